-- uses: numbered_bars, filing_versions
WITH entries AS (
    SELECT ticker, fiscal_year, screen, min(bar_no) AS entry_no
    FROM filing_versions
    LEFT JOIN numbered_bars ON symbol = ticker AND trade_date - filed_on BETWEEN 1 AND 7
    WHERE version_no = 1
    GROUP BY 1, 2, 3
), held AS (
    SELECT fiscal_year, screen, sold.adj_close / bought.adj_close AS growth
    FROM entries
    LEFT JOIN numbered_bars AS bought ON bought.symbol = ticker AND bought.bar_no = entry_no
    LEFT JOIN numbered_bars AS sold ON sold.symbol = ticker AND sold.bar_no = entry_no + 60
)
SELECT fiscal_year, screen, count(*) AS n_filings, count(growth) AS n_priced,
       count(*) FILTER (growth > 1) AS n_gained, avg(growth) AS mean_growth,
       median(growth) AS median_growth
FROM held
GROUP BY 1, 2
