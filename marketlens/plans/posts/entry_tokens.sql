-- Every run of letters in an archive entry, lower-cased.
SELECT entry_id, lower(unnest(regexp_extract_all(title, '\pL+'))) AS word
FROM post_archive
