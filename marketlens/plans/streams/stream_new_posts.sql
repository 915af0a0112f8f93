SELECT post_id, delivery_id, make_timestamp(epoch_us(received_at)) AS received_at, post_text,
       retweet_count
FROM post_stream
WHERE post_id NOT IN (SELECT post_id FROM post_archive)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, delivery_id) = 1
