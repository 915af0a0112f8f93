-- The last stored entry of each post.
SELECT *
FROM post_archive
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY post_id)
