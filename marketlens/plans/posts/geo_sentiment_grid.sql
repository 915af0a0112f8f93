-- uses: last_entries
SELECT floor(latitude)::INTEGER AS cell_lat, floor(longitude)::INTEGER AS cell_lon,
       count(*) AS n_posts,
       count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       (n_positive - n_negative) / n_posts AS net
FROM last_entries
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
