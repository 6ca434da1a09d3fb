-- uses: market
WITH ever_listed AS (
    SELECT 'stock' AS asset_class, symbol AS asset_id, max(modified_at) AS listed_at
    FROM listing_line WHERE cap >= 10000000000 GROUP BY symbol
    UNION ALL
    SELECT 'coin', coin_id, max(polled_at) FROM capped_entry GROUP BY coin_id
)
SELECT asset_class, asset_id, count(*) AS n_missing, min(quote_date) AS from_date,
    max(quote_date) AS to_date, listed_at
FROM ever_listed JOIN due_day USING (asset_class)
ANTI JOIN raw_row USING (asset_class, asset_id, quote_date)
GROUP BY asset_class, asset_id, listed_at
