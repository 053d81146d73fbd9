-- Corpus rows training must skip, with their reasons in rule order.
SELECT tweet_id, label,
       list_filter([CASE WHEN label IS NULL THEN 'null_label' END,
                    CASE WHEN label < 0 THEN 'negative_label' END,
                    CASE WHEN text IS NULL THEN 'null_text' END], lambda r: r IS NOT NULL) AS reasons
FROM labeled_tweets
WHERE label IS NULL OR label < 0 OR text IS NULL
