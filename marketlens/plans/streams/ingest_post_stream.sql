-- uses: post_times
WITH mentions AS (
    SELECT DISTINCT delivery_id,
           upper(unnest(regexp_extract_all(post_text, '\$[A-Za-z0-9_]+'))) AS cashtag
    FROM post_stream
), tokens AS (
    SELECT delivery_id, lower(unnest(regexp_extract_all(post_text, '\pL+'))) AS word
    FROM post_stream
), scores AS (
    SELECT delivery_id, sum(score) AS score FROM tokens JOIN lexicon USING (word) GROUP BY 1
)
SELECT delivery_id, cashtag, post_id, author.screen_name AS author, instant AS created_at,
       instant::DATE AS post_day, geo.latitude, geo.longitude, post_text, retweet_count,
       ['negative', 'neutral', 'positive'][sign(coalesce(score, 0)) + 2] AS sentiment,
       coalesce([h.tag_text FOR h IN entities.hashtags IF h.tag_text IS NOT NULL], []) AS hashtags
FROM post_stream
JOIN mentions USING (delivery_id)
LEFT JOIN scores USING (delivery_id)
LEFT JOIN post_times ON time_text = post_stream.created_at
WHERE cashtag IN (SELECT upper(cashtag) FROM watchlist)
