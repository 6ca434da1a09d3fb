-- uses: market
WITH poll AS (
    SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS poll_before
    FROM (SELECT DISTINCT polled_at FROM coin_listings)
),
ranked AS (
    SELECT polled_at, coin_id,
        row_number() OVER (PARTITION BY polled_at ORDER BY market_cap DESC, coin_id) AS cap_rank,
        market_cap, market_cap / sum(market_cap) OVER (PARTITION BY polled_at) AS cap_share
    FROM (
        SELECT * FROM capped_entry
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY polled_at, coin_id)
    )
)
SELECT r.*, b.cap_rank AS previous_rank
FROM ranked r JOIN poll p ON p.polled_at = r.polled_at
LEFT JOIN ranked b ON b.polled_at = poll_before AND b.coin_id = r.coin_id
WHERE r.cap_rank <= 10
