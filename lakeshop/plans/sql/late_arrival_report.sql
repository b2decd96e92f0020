-- Per landing date of the order feed: rows, late rows, largest lag, NULL dates.
SELECT feed_date, count(*) AS rows,
       CAST(sum(CASE WHEN CAST(orderDate AS DATE) < feed_date THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(max(date_diff('day', CAST(orderDate AS DATE), feed_date)) AS INTEGER) AS max_lag_days,
       CAST(sum(CASE WHEN orderDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_dates
FROM order_feed GROUP BY feed_date
