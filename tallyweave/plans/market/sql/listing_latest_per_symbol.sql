-- uses: market
SELECT symbol, arg_max(company, (modified_at, line_id)) AS company,
    arg_max(country, (modified_at, line_id)) AS country,
    arg_max(sector, (modified_at, line_id)) AS sector,
    arg_max(cap::DECIMAL(18, 2), (modified_at, line_id)) FILTER (cap > 0) AS market_cap,
    min(modified_at) AS first_seen, max(modified_at) AS last_seen,
    count(DISTINCT file_name) AS n_downloads,
    symbol IN (SELECT symbol FROM newest_line) AS still_listed
FROM listing_line GROUP BY symbol
