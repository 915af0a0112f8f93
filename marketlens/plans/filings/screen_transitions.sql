-- uses: filing_versions
WITH moves AS (
    SELECT this_year.fiscal_year, this_year.screen AS from_screen,
           coalesce(next_year.screen, 'absent') AS to_screen, count(*) AS n_companies
    FROM filing_versions AS this_year
    LEFT JOIN filing_versions AS next_year
        ON next_year.is_current AND next_year.ticker = this_year.ticker
       AND next_year.fiscal_year = this_year.fiscal_year::BIGINT + 1
    WHERE this_year.is_current
    GROUP BY 1, 2, 3
)
SELECT *, n_companies / sum(n_companies) OVER (PARTITION BY fiscal_year, from_screen) AS share
FROM moves
