-- uses: entry_tokens
WITH best AS (
    SELECT entry_id, lang, count(DISTINCT word) AS hits
    FROM entry_tokens
    JOIN (SELECT lang, unnest(words) AS word FROM language_profiles) USING (word)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY hits DESC, lang) = 1
)
SELECT entry_id, coalesce(lang, 'unknown') AS lang, coalesce(hits, 0)::INTEGER AS n_hits
FROM post_archive LEFT JOIN best USING (entry_id)
