SELECT post_id, delivery_id, make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(min(epoch_us(received_at)) OVER post) AS first_received_at,
       count(*) OVER post AS n_deliveries, author.screen_name AS author, post_text, retweet_count
FROM post_stream
WINDOW post AS (PARTITION BY post_id)
QUALIFY row_number() OVER (post ORDER BY received_at DESC, delivery_id DESC) = 1
