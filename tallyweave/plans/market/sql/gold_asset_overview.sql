-- uses: market
WITH listed AS (
    SELECT * FROM (
        SELECT 'stock' AS asset_class, symbol AS asset_id, company AS name, sector,
            cap::DECIMAL(18, 2)::DOUBLE AS market_cap, line_id AS place
        FROM newest_line
        UNION ALL
        SELECT 'coin', coin_id, coin_name, NULL, market_cap, entry_id FROM newest_entry
    )
    WHERE market_cap > 0
    QUALIFY place = max(place) OVER (PARTITION BY asset_class, asset_id)
),
last_quote AS (
    SELECT asset_class, asset_id, quote_date AS last_date, price AS last_price,
        daily_return AS last_return, 1 - price / max(price) OVER asset AS below_peak
    FROM asset_quote
    WINDOW asset AS (PARTITION BY asset_class, asset_id)
    QUALIFY quote_date = max(quote_date) OVER asset
)
SELECT * EXCLUDE (place) FROM listed LEFT JOIN last_quote USING (asset_class, asset_id)
