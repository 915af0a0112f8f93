-- Every use of a word in an archive entry.
-- uses: load_stop_words
SELECT entry_id, cashtag, sentiment,
       regexp_replace(lower(regexp_replace(piece, '\pC', '?', 'g')), '^\pP+|\pP+$', '', 'g') AS word
FROM (SELECT *, unnest(string_split(title, ' ')) AS piece FROM post_archive)
WHERE length(word) >= 4 AND word NOT IN (SELECT * FROM load_stop_words)
