-- Tweets carrying two or more distinct labels, with all their rows counted.
SELECT tweet_id,
       list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))) AS labels,
       count(*) AS "rows"
FROM labeled_tweets
GROUP BY tweet_id
HAVING count(DISTINCT label) >= 2
