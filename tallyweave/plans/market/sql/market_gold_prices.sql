-- uses: market
SELECT asset_class, asset_id, cal_date, arg_max(price, quote_date) AS price,
    max(quote_date) AS quoted_on
FROM asset_quote JOIN market_days ON quote_date <= cal_date
GROUP BY asset_class, asset_id, cal_date
