-- uses: load_post_archive, load_price_bars
WITH bars AS (
    SELECT '$' || symbol AS tag, trade_date, close_price, adj_close FROM load_price_bars
)
SELECT entry_id, cashtag, post_day, base.trade_date AS base_date, base.close_price AS base_close,
       later.trade_date AS next_date, later.adj_close / base.adj_close AS next_growth
FROM load_post_archive
ASOF LEFT JOIN bars AS base ON base.tag = cashtag AND base.trade_date <= post_day
ASOF LEFT JOIN bars AS later ON later.tag = cashtag AND later.trade_date > post_day
WHERE cashtag IS NOT NULL AND post_day IS NOT NULL
