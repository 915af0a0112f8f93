-- uses: filing_versions, daily_sentiment
SELECT filing_id, ticker, filed_on, screen,
       coalesce(sum(n_posts) FILTER (post_day < filed_on), 0)::BIGINT AS n_before,
       coalesce(sum(n_posts) FILTER (post_day >= filed_on), 0)::BIGINT AS n_after,
       sum(n_positive - n_negative) FILTER (post_day < filed_on) / n_before AS net_before,
       sum(n_positive - n_negative) FILTER (post_day >= filed_on) / n_after AS net_after
FROM filing_versions
JOIN daily_sentiment ON cashtag = '$' || ticker AND post_day - filed_on BETWEEN -7 AND 6
GROUP BY 1, 2, 3, 4
