-- uses: market
SELECT asset_class, asset_id, count(*) AS n_quotes, min(quote_date) AS first_date,
    max(quote_date) AS last_date,
    arg_max(price, quote_date) / arg_min(price, quote_date) - 1 AS total_return,
    stddev_samp(daily_return) AS volatility, max(1 - price / peak) AS max_drawdown
FROM (
    SELECT *, max(price) OVER (PARTITION BY asset_class, asset_id ORDER BY quote_date) AS peak
    FROM asset_quote
)
GROUP BY asset_class, asset_id
