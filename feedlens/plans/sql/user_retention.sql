-- Users by their first week (from Monday, UTC) and how many of them publish in each week from then on.
WITH active AS (
    SELECT DISTINCT CASE WHEN topic = 'post' THEN attributes['user'] ELSE attributes['fromUser'] END AS author,
           CAST(date_trunc('week', timezone('UTC', publish_time)) AS DATE) AS week
    FROM bus_messages
    WHERE topic IN ('post', 'message')
), users AS (
    SELECT author, min(week) AS first_week FROM active WHERE author IS NOT NULL GROUP BY author
), grid AS (
    SELECT DISTINCT first_week, CAST(unnest(range((SELECT max(week) - min(first_week) FROM active, users) // 7 + 1)) AS INT) AS weeks_after
    FROM users
)
SELECT first_week, weeks_after,
       (SELECT count(*) FROM users u WHERE u.first_week = g.first_week) AS users,
       (SELECT count(*) FROM users u JOIN active a USING (author)
        WHERE u.first_week = g.first_week AND a.week = g.first_week + 7 * weeks_after) AS active
FROM grid g
WHERE first_week + 7 * weeks_after <= (SELECT max(week) FROM active WHERE author IS NOT NULL)
