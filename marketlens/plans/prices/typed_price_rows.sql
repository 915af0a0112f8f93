-- Every raw price line with its fields typed, and whether it is usable.
WITH numbers AS (
    SELECT nullif(upper(trim(symbol, ' ')), '') AS symbol,
           CASE WHEN regexp_full_match(trade_date, ' *\d{4}-\d\d-\d\d *')
                 AND trade_date NOT LIKE '%0000-%'
                THEN try_cast(trade_date AS DATE) END AS trade_date,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [open_price, high_price, low_price, close_price, adj_close, volume]] AS n,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM price_rows
)
SELECT symbol, trade_date,
       CASE WHEN n[1] > 0 THEN n[1] END AS open_price,
       CASE WHEN n[2] > 0 THEN n[2] END AS high_price,
       CASE WHEN n[3] > 0 THEN n[3] END AS low_price,
       CASE WHEN n[4] > 0 THEN n[4] END AS close_price,
       CASE WHEN n[5] > 0 THEN n[5] END AS adj_close,
       CASE WHEN n[6] >= 0 AND n[6] < 1e15 THEN trunc(n[6])::BIGINT END AS volume,
       fetched_at,
       symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL AS accepted
FROM numbers
