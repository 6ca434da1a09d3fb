-- uses: market
WITH stored AS (
    SELECT * FROM stock_quotes
    QUALIFY row_number()
        OVER (PARTITION BY symbol, quote_date ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT symbol, quote_date, coalesce(n.open_price, o.open_price) AS open_price,
    coalesce(n.high_price, o.high_price) AS high_price,
    coalesce(n.low_price, o.low_price) AS low_price,
    coalesce(n.close_price, o.close_price) AS close_price, coalesce(n.volume, o.volume) AS volume,
    CASE WHEN o.row_id IS NULL THEN 'inserted'
        WHEN coalesce(n.open_price, o.open_price) IS DISTINCT FROM o.open_price
            OR coalesce(n.high_price, o.high_price) IS DISTINCT FROM o.high_price
            OR coalesce(n.low_price, o.low_price) IS DISTINCT FROM o.low_price
            OR coalesce(n.close_price, o.close_price) IS DISTINCT FROM o.close_price
            OR coalesce(n.volume, o.volume) IS DISTINCT FROM o.volume THEN 'updated'
        ELSE 'kept' END AS outcome
FROM stored o FULL JOIN scraped_quote n USING (symbol, quote_date)
