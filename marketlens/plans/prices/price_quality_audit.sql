-- uses: load_price_bars
WITH lines AS (
    SELECT symbol, count(*) AS n_rows, count(*) FILTER (NOT accepted) AS n_rejected
    FROM typed_price_rows
    GROUP BY 1
), days AS (
    SELECT symbol, trade_date, count(DISTINCT close_price) AS n_closes,
           min(fetched_at)::DATE AS first_fetched_on
    FROM typed_price_rows
    WHERE accepted
    GROUP BY 1, 2
), bars AS (
    SELECT * FROM load_price_bars JOIN days USING (symbol, trade_date)
)
SELECT lines.symbol, n_rows, n_rejected,
       n_rows - n_rejected - count(trade_date) AS n_superseded,
       count(trade_date) AS n_bars,
       count(*) FILTER (n_closes > 1) AS n_conflict_days,
       count(trade_date) FILTER (open_price + high_price + low_price + adj_close + volume IS NULL)
           AS n_incomplete,
       count(*) FILTER (close_price > high_price OR close_price < low_price) AS n_inconsistent,
       count(*) FILTER (first_fetched_on > trade_date) AS n_late,
       min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM lines
LEFT JOIN bars ON bars.symbol = lines.symbol
GROUP BY 1, 2, 3
