-- uses: market
WITH wanted AS (
    SELECT symbol, unnest((SELECT list(cal_date) FROM market_days WHERE is_trading)) AS missing_date
    FROM newest_line
    EXCEPT
    SELECT symbol, quote_date FROM stock_quotes
),
stored AS (
    SELECT symbol, min(quote_date) AS earliest, max(quote_date) AS latest
    FROM stock_quotes GROUP BY symbol
)
SELECT symbol, missing_date,
    CASE WHEN earliest IS NULL THEN 'never_loaded' WHEN missing_date < earliest THEN 'before_first'
        WHEN missing_date > latest THEN 'after_last' ELSE 'hole' END AS gap_kind
FROM wanted LEFT JOIN stored USING (symbol)
