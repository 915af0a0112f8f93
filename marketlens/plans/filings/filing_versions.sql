-- uses: company_screens
WITH placed AS (
    SELECT filing_id, ratios.ticker, ratios.fiscal_year, filed_on,
           coalesce(screen, 'neither') AS screen
    FROM financial_ratios AS ratios LEFT JOIN company_screens USING (filing_id)
    WHERE ratios.ticker IS NOT NULL AND ratios.fiscal_year IS NOT NULL AND filed_on IS NOT NULL
)
SELECT filing_id, ticker, fiscal_year, (row_number() OVER history)::INTEGER AS version_no,
       filed_on, lead(filed_on) OVER history AS valid_to, valid_to IS NULL AS is_current, screen,
       coalesce(screen <> lag(screen) OVER history, false) AS screen_changed
FROM placed
WINDOW history AS (PARTITION BY ticker, fiscal_year ORDER BY filed_on, filing_id)
