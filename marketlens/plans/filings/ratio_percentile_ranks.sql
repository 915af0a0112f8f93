-- uses: filing_versions
WITH ratio_values AS (
    SELECT ticker, fiscal_year,
           unnest(['cash_ratio', 'current_ratio', 'debt_ratio', 'cash_flow_to_debt']) AS ratio,
           unnest([cash_ratio, current_ratio, debt_ratio, cash_flow_to_debt]) AS ratio_value
    FROM financial_ratios
    WHERE filing_id IN (SELECT filing_id FROM filing_versions WHERE is_current)
)
SELECT *, count(*) OVER peers AS n_peers,
       percent_rank() OVER (peers ORDER BY ratio_value) AS percentile,
       median(ratio_value) OVER peers AS peer_median
FROM ratio_values
WHERE ratio_value IS NOT NULL
WINDOW peers AS (PARTITION BY fiscal_year, ratio)
