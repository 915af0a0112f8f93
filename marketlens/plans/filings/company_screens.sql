-- uses: financial_ratios
SELECT filing_id, fiscal_year,
       CASE WHEN debt_ratio >= 2
             AND cash_ratio < 1 AND current_ratio < 1 AND cash_flow_to_debt < 1 THEN 'distressed'
            WHEN debt_ratio >= 0 AND debt_ratio < 2
             AND cash_ratio >= 1 AND current_ratio >= 1 AND cash_flow_to_debt >= 1 THEN 'healthy'
       END AS screen,
       cash_ratio, current_ratio, debt_ratio, cash_flow_to_debt, ticker
FROM financial_ratios
WHERE screen IS NOT NULL
