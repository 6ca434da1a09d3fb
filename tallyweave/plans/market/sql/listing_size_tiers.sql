-- uses: market
WITH capped AS (
    SELECT file_name, symbol, max(cap) FILTER (cap > 0) AS highest FROM listing_line GROUP BY ALL
)
SELECT file_name,
    CASE WHEN highest >= 200000000000 THEN 'mega' WHEN highest >= 10000000000 THEN 'large'
        WHEN highest > 0 THEN 'smaller' ELSE 'unknown' END AS tier,
    tier IN ('mega', 'large') AS selected, count(*) AS n_symbols,
    sum(highest::DECIMAL(18, 2)) AS total_cap,
    total_cap / nullif(sum(total_cap) OVER (PARTITION BY file_name), 0) AS cap_share
FROM capped GROUP BY file_name, tier
