-- uses: market
SELECT response_id, point_at AT TIME ZONE 'UTC' AS point_at, coin_id,
    last(value ORDER BY place) FILTER (name = 'prices') AS price,
    last(value ORDER BY place) FILTER (name = 'market_caps') AS market_cap,
    last(value ORDER BY place) FILTER (name = 'total_volumes') AS total_volume
FROM chart_point GROUP BY response_id, point_at, coin_id
