-- uses: price_index, filing_versions
SELECT symbol, trade_date, signal, filing_id, fiscal_year, screen,
       (trade_date - filed_on)::INTEGER AS filing_age_days
FROM price_index LEFT JOIN filing_versions ON ticker = symbol AND filed_on < trade_date
WHERE signal <> 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fiscal_year DESC, filed_on DESC, filing_id DESC) = 1
