WITH typed AS (
    SELECT DISTINCT filing_id, nullif(upper(trim(ticker, ' ')), '') AS ticker, fiscal_year,
           filed_on,
           [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE))
                 THEN try_cast(t AS DOUBLE) END
            FOR t IN [cash, current_assets, current_liabilities, long_term_debt, total_equity,
                      net_cash_flow]] AS amounts
    FROM filings
)
SELECT filing_id, ticker, fiscal_year, filed_on,
       amounts[1] / nullif(amounts[3], 0) AS cash_ratio,
       amounts[2] / nullif(amounts[3], 0) AS current_ratio,
       amounts[4] / nullif(amounts[5], 0) AS debt_ratio,
       amounts[6] / nullif(amounts[4], 0) AS cash_flow_to_debt
FROM typed
