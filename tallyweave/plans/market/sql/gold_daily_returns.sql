-- uses: market
SELECT asset_class, asset_id, quote_date, price, lag(quote_date) OVER recent AS previous_date,
    daily_return,
    if(count(price) OVER recent = 20, avg(price) OVER recent, NULL) AS mean_20,
    if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL)
        AS volatility_20
FROM asset_quote
WINDOW recent AS (PARTITION BY asset_class, asset_id ORDER BY quote_date ROWS 19 PRECEDING)
