-- uses: entry_words
SELECT cashtag, sentiment, word, count(*) AS n_uses
FROM entry_words
WHERE cashtag IS NOT NULL AND sentiment IN ('positive', 'negative', 'neutral')
GROUP BY ALL
