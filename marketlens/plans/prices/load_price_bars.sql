-- uses: typed_price_rows
SELECT * EXCLUDE (accepted)
FROM typed_price_rows
WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY fetched_at DESC, close_price DESC, open_price DESC NULLS LAST,
             high_price DESC NULLS LAST, low_price DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST) = 1
