-- uses: market
SELECT asset_class, asset_id, cal_date,
    arg_max(price, (quote_date, loaded_at, row_id)) AS price, max(quote_date) AS quoted_on,
    arg_max(price, (quote_date, loaded_at, row_id))
        FILTER (epoch(loaded_at) < epoch(DATE '2024-02-01')) AS previous_price
FROM raw_row JOIN market_days ON quote_date <= cal_date
WHERE raw_row.price > 0
GROUP BY asset_class, asset_id, cal_date
