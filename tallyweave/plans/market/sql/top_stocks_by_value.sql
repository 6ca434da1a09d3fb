-- uses: market
SELECT file_name, symbol, sector,
    row_number() OVER (PARTITION BY file_name, sector ORDER BY cents DESC, symbol)::INT AS cap_rank,
    company, cents AS market_cap
FROM (
    SELECT *, cap::DECIMAL(18, 2) AS cents FROM listing_line WHERE cap > 0
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_name, symbol)
)
QUALIFY cap_rank <= 5
