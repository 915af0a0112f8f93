-- uses: ingest_post_stream, load_stop_words
WITH posts AS (
    SELECT * FROM ingest_post_stream WHERE post_day BETWEEN '2017-05-01' AND '2017-05-10'
), hours AS (
    SELECT cashtag, sentiment, date_trunc('hour', created_at) AS timeslice, count(*) AS n
    FROM posts
    GROUP BY 1, 2, 3
), words AS (
    SELECT cashtag, sentiment,
           regexp_replace(lower(regexp_replace(piece, '\pC', '?', 'g')), '^\pP+|\pP+$', '', 'g')
               AS word,
           count(*) AS n_uses
    FROM (SELECT *, unnest(string_split(post_text, ' ')) AS piece FROM posts)
    WHERE sentiment <> 'neutral' AND length(word) >= 4
      AND word NOT IN (SELECT * FROM load_stop_words)
    GROUP BY 1, 2, 3
), clouds AS (
    SELECT cashtag, sentiment, least(count(*), 600) AS n_words,
           first(word ORDER BY n_uses DESC, word) AS top_word
    FROM words
    GROUP BY 1, 2
)
SELECT cashtag, sentiment, sum(n)::BIGINT AS n_posts, count(*) AS n_hours,
       first(timeslice ORDER BY n DESC, timeslice) AS peak_hour,
       coalesce(n_words, 0) AS n_cloud_words, top_word
FROM hours LEFT JOIN clouds USING (cashtag, sentiment)
GROUP BY ALL
