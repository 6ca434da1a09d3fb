-- uses: market
SELECT symbol, company, if(cap >= 200000000000, 'mega', 'large') AS tier,
    cap::DECIMAL(18, 2) AS market_cap, try_cast(figures[2] AS DECIMAL(18, 4)) AS last_sale,
    try_cast(figures[3] AS DECIMAL(18, 4)) AS pct_change,
    if(contains(figures[4], '.'), NULL, figures[4])::BIGINT AS ipo_year, country, sector, file_name
FROM newest_line WHERE cap >= 10000000000
QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol)
