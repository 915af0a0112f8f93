-- uses: classify_sentiment, detect_language
WITH cells AS (
    SELECT lang,
           if(entry.sentiment IN ('positive', 'negative', 'neutral'), entry.sentiment, 'other')
               AS stored_label,
           computed.sentiment AS computed_label,
           count(*) AS n_entries
    FROM post_archive AS entry
    JOIN classify_sentiment AS computed USING (entry_id)
    JOIN detect_language USING (entry_id)
    GROUP BY 1, 2, 3
)
SELECT *, n_entries / sum(n_entries) OVER (PARTITION BY lang, stored_label) AS share
FROM cells
