-- uses: csv_data_lines
WITH bound AS (
    SELECT file_name, line_no, fields,
           CASE WHEN fields IS NOT NULL
                THEN coalesce(fields[list_position(names, 'Symbol')], file_name[:-5]) END AS name,
           fields[list_position(names, 'Date')] AS day,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [fields[list_position(names, h)]
                      FOR h IN ['Open', 'High', 'Low', 'Close', 'Adj_Close', 'Volume']]] AS n
    FROM csv_data_lines
    WHERE suffix(file_name, '.csv') AND NOT suffix(file_name, '_fundamentals.csv')
), typed AS (
    SELECT file_name, line_no, fields,
           nullif(upper(trim(name, ' ')), '') AS symbol,
           CASE WHEN regexp_full_match(day, ' *\d{4}-\d\d-\d\d *') AND day NOT LIKE '%0000-%'
                THEN try_cast(day AS DATE) END AS trade_date,
           CASE WHEN n[1] > 0 THEN n[1] END AS open_price,
           CASE WHEN n[2] > 0 THEN n[2] END AS high_price,
           CASE WHEN n[3] > 0 THEN n[3] END AS low_price,
           CASE WHEN n[4] > 0 THEN n[4] END AS close_price,
           CASE WHEN n[5] > 0 THEN n[5] END AS adj_close,
           CASE WHEN n[6] >= 0 AND n[6] < 1e15 THEN trunc(n[6])::BIGINT END AS volume
    FROM bound
)
SELECT file_name, line_no,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN symbol IS NULL OR trade_date IS NULL OR close_price IS NULL THEN 'rejected'
            ELSE 'ok' END AS status,
       * EXCLUDE (file_name, line_no, fields)
FROM typed
