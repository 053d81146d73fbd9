-- Direct messages with a text as 'message' envelopes; sender and recipient, each left out when null.
SELECT dm_id AS id, 'message' AS topic, encode(text) AS data,
       map_from_entries(list_filter([{'k': 'fromUser', 'v': from_user}, {'k': 'toUser', 'v': to_user}],
                                    lambda e: e.v IS NOT NULL)) AS attributes
FROM direct_messages
WHERE text IS NOT NULL
