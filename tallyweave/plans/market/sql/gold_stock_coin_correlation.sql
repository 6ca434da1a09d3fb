-- uses: market
WITH top_coin AS (
    SELECT coin_id FROM newest_entry GROUP BY coin_id ORDER BY max(market_cap) DESC, coin_id LIMIT 5
),
shared AS (
    SELECT s.asset_id AS symbol, coin_id, s.price / lag(s.price) OVER pair - 1 AS stock_return,
        c.price / lag(c.price) OVER pair - 1 AS coin_return
    FROM asset_quote s JOIN asset_quote c USING (quote_date) JOIN top_coin ON coin_id = c.asset_id
    WHERE s.asset_class = 'stock' AND c.asset_class = 'coin'
    WINDOW pair AS (PARTITION BY s.asset_id, coin_id ORDER BY quote_date)
)
SELECT symbol, coin_id, count(stock_return) AS n_returns,
    CASE WHEN min(stock_return) < max(stock_return) AND min(coin_return) < max(coin_return)
        THEN corr(stock_return, coin_return) END AS correlation
FROM shared GROUP BY symbol, coin_id HAVING n_returns >= 20
