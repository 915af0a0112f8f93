-- uses: load_price_bars, read_price_files
WITH files AS (
    SELECT symbol, trade_date, close_price AS file_close, volume AS file_volume
    FROM read_price_files
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY file_name DESC, line_no DESC) = 1
), spans AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM files
    GROUP BY 1
), bars AS (
    SELECT symbol, trade_date, close_price AS row_close, volume AS row_volume
    FROM load_price_bars JOIN spans USING (symbol)
    WHERE trade_date BETWEEN first_date AND last_date
)
SELECT symbol, trade_date,
       CASE WHEN file_close IS NULL THEN 'only_rows'
            WHEN row_close IS NULL THEN 'only_files'
            WHEN abs(row_close - file_close) > 0.005 THEN 'close_differs'
            WHEN row_volume <> file_volume THEN 'volume_differs' END AS finding,
       row_close, file_close, row_volume, file_volume
FROM bars FULL JOIN files USING (symbol, trade_date)
WHERE finding IS NOT NULL
