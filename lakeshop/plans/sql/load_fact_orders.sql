-- Order fact: each order id once, from its first arrival.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS rn
  FROM order_feed
)
SELECT
  orderId AS order_id, customerId AS order_customer_id, CAST(orderDate AS DATE) AS order_date,
  CAST(NULL AS VARCHAR) AS order_status, paymentMethod AS payment_method,
  orderPlatform AS order_platform,
  CAST(year(CAST(orderDate AS DATE)) AS INTEGER) AS order_year,
  CAST(month(CAST(orderDate AS DATE)) AS INTEGER) AS order_month,
  feed_date AS ingestion_date
FROM ranked WHERE rn = 1
