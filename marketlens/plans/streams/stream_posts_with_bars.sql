-- uses: ingest_post_stream, load_price_bars
SELECT delivery_id, cashtag, post_day, sentiment, open_price, close_price,
       CASE sentiment WHEN 'positive' THEN close_price > open_price
                      WHEN 'negative' THEN close_price <= open_price END AS agrees
FROM ingest_post_stream
LEFT JOIN load_price_bars ON '$' || symbol = cashtag AND trade_date = post_day
WHERE post_day IS NOT NULL
