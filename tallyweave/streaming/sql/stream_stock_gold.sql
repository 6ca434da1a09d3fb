-- uses: market
WITH quote AS (
    SELECT asset_id AS symbol, quote_date, price, NULL::BIGINT AS line_id
    FROM asset_quote WHERE asset_class = 'stock'
    UNION ALL
    SELECT symbol, quote_date, close_price::DOUBLE, line_id
    FROM scraped_quote ANTI JOIN stock_quotes USING (symbol, quote_date)
    WHERE close_price > 0 AND symbol IN (SELECT symbol FROM listing_line WHERE cap >= 10000000000)
        AND quote_date IN (SELECT cal_date FROM market_days WHERE is_trading)
)
SELECT symbol, cal_date, price, quote_date AS quoted_on, line_id
FROM quote JOIN market_days ON quote_date <= cal_date
QUALIFY row_number() OVER (PARTITION BY symbol, cal_date ORDER BY quote_date DESC) = 1
