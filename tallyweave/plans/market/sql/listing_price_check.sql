-- uses: market
WITH entry AS (
    SELECT 'stock' AS asset_class, line_id AS listing_id, symbol AS asset_id,
        make_timestamp(epoch_us(modified_at))::DATE AS listed_on, figures[2]::DOUBLE AS listed_price
    FROM listing_line
    UNION ALL
    SELECT 'coin', entry_id, coin_id, make_timestamp(epoch_us(polled_at))::DATE,
        if(isfinite(current_price), current_price, NULL)
    FROM coin_listings
)
SELECT e.*, quote_date AS quoted_on, price AS quote_price,
    (listed_on - quote_date)::INT AS age_days, listed_price / price AS price_ratio
FROM entry e LEFT JOIN asset_quote q
    ON e.asset_class = q.asset_class AND e.asset_id = q.asset_id AND quote_date <= listed_on
QUALIFY row_number() OVER (PARTITION BY e.asset_class, listing_id ORDER BY quote_date DESC) = 1
