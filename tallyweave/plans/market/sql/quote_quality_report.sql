-- uses: market
WITH trading AS (SELECT cal_date FROM market_days WHERE is_trading),
tested AS (
    SELECT symbol, count(*) AS n_rows, count(DISTINCT quote_date) AS n_days,
        count(DISTINCT quote_date) FILTER (closes > 1) AS conflicting_days,
        count(*) FILTER (close_price IS NULL OR close_price <= 0) AS bad_close,
        count(*) FILTER (high_price < low_price OR open_price > high_price OR open_price < low_price
            OR close_price > high_price OR close_price < low_price) AS bad_range,
        count(*) FILTER (cal_date IS NULL) AS off_calendar, max(quote_date) AS last_date
    FROM (
        SELECT *, count(DISTINCT close_price) OVER (PARTITION BY symbol, quote_date) AS closes
        FROM stock_quotes LEFT JOIN trading ON cal_date = quote_date
    )
    GROUP BY symbol
)
SELECT *, (SELECT count(*) FROM trading WHERE cal_date > last_date) AS days_behind FROM tested
