-- uses: market
SELECT coin_id, row_number() OVER (ORDER BY market_cap DESC, coin_id) AS cap_rank, ticker, coin_name,
    if(isfinite(current_price), current_price, NULL) AS current_price, market_cap,
    if(isfinite(total_volume), total_volume, NULL) AS total_volume, polled_at
FROM (SELECT * FROM newest_entry QUALIFY entry_id = max(entry_id) OVER (PARTITION BY coin_id))
