-- uses: market
SELECT symbol, date_trunc('month', quote_date)::DATE AS month_start, count(*) AS n_days,
    arg_min(open_price, quote_date) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, arg_max(close_price, quote_date) AS close_price,
    sum(volume)::BIGINT AS volume
FROM (
    SELECT * FROM stock_quotes WHERE close_price > 0
    QUALIFY row_number()
        OVER (PARTITION BY symbol, quote_date ORDER BY loaded_at DESC, row_id DESC) = 1
)
GROUP BY symbol, month_start
