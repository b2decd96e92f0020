-- Distinct orders per order day of their first arrival.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_feed
)
SELECT CAST(orderDate AS DATE) AS order_day, count(*) AS orders
FROM firsts WHERE rn = 1 AND orderDate IS NOT NULL GROUP BY 1
