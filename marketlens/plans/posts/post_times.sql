-- The instant of each readable time text in the archive and the feed.
WITH texts AS (
    SELECT created_at AS time_text FROM post_archive
    UNION
    SELECT created_at FROM post_stream
)
SELECT time_text,
       try_strptime(time_text[5:19] || time_text[26:30], '%b %d %H:%M:%S %Y')
           - to_minutes(if(time_text[21] = '-', -1, 1)
                        * (60 * try_cast(time_text[22:23] AS INTEGER)
                           + try_cast(time_text[24:25] AS INTEGER))) AS instant
FROM texts
WHERE regexp_full_match(time_text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d '
          || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d\d[0-5]\d \d{4}')
  AND time_text[22:25] <= '1800' AND time_text[27:30] <> '0000'
