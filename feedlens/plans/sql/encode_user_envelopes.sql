-- Members with a name as 'user' envelopes; age as a decimal string, left out when null.
SELECT member_id AS id, 'user' AS topic, encode(name) AS data,
       map_from_entries(list_filter([{'k': 'age', 'v': CAST(age AS VARCHAR)}], lambda e: e.v IS NOT NULL)) AS attributes
FROM members
WHERE name IS NOT NULL
