-- uses: market
WITH new_day AS (
    SELECT * FROM (
        SELECT 'stock' AS asset_class, symbol AS asset_id, quote_date, close_price::DOUBLE AS price
        FROM scraped_quote
        UNION ALL
        SELECT 'coin', coin_id, quote_date, price FROM fetched_quote
    )
    ANTI JOIN raw_row USING (asset_class, asset_id, quote_date)
),
asset_day AS (
    SELECT asset_class, asset_id, quote_date, max(price) AS price, list(origin) AS origins
    FROM (
        SELECT *, 'new' AS origin FROM new_day
        UNION ALL SELECT asset_class, asset_id, quote_date, price, 'stored' FROM raw_row
        UNION ALL SELECT asset_class, asset_id, quote_date, NULL, 'wanted' FROM missing_pair
        UNION ALL SELECT asset_class, asset_id, NULL, NULL, 'listed' FROM listed_asset
    )
    GROUP BY ALL
)
SELECT asset_class, asset_id,
    count(*) FILTER (list_has_all(origins, ['new', 'wanted'])) AS batch_days,
    count(*) FILTER (origins = ['new']) AS stream_days,
    count(*) FILTER (list_has_any(origins, ['new', 'stored'])) AS archived_days,
    count(*) FILTER (origins = ['wanted']) AS requested_days,
    max(quote_date) FILTER (price > 0) AS last_priced
FROM asset_day GROUP BY asset_class, asset_id
