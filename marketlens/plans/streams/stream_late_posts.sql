-- uses: ingest_post_stream
WITH deliveries AS (
    SELECT cashtag, date_trunc('hour', post.created_at) AS timeslice,
           epoch_us(received_at) > epoch_us(timeslice + INTERVAL 70 MINUTES) AS is_late,
           epoch_us(received_at) - epoch_us(post.created_at) AS delay_micros
    FROM ingest_post_stream AS post JOIN post_stream USING (delivery_id)
    WHERE post.created_at IS NOT NULL
)
SELECT cashtag, timeslice, count(*) FILTER (NOT is_late) AS n_on_time,
       count(*) FILTER (is_late) AS n_late,
       floor(max(delay_micros) / 1e6)::BIGINT AS max_delay_seconds
FROM deliveries
GROUP BY 1, 2
