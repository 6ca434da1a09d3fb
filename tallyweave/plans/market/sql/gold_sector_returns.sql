-- uses: market
SELECT sector, quote_date, count(*) AS n_stocks, count(*) FILTER (daily_return > 0) AS n_up,
    sum(daily_return * cap::DOUBLE) / sum(cap::DOUBLE) AS weighted_return
FROM (
    SELECT * FROM asset_quote
    JOIN listing_line
        ON symbol = asset_id AND make_timestamp(epoch_us(modified_at))::DATE < quote_date
    WHERE asset_class = 'stock' AND daily_return IS NOT NULL AND cap > 0
    QUALIFY row_number()
        OVER (PARTITION BY symbol, quote_date ORDER BY modified_at DESC, line_id DESC) = 1
)
GROUP BY sector, quote_date
