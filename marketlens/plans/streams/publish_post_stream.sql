-- uses: ingest_post_stream
SELECT DISTINCT ON (delivery_id)
       author, strftime(created_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.000+0000') AS created_text,
       if(isfinite(latitude), latitude, NULL) AS latitude,
       if(isfinite(longitude), longitude, NULL) AS longitude,
       post_text, retweet_count, sentiment, hashtags
FROM ingest_post_stream
