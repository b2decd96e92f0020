-- Silver orders: warehouse names, order date with its year and month, load date.
SELECT
  orderId AS order_id, customerId AS order_customer_id, CAST(orderDate AS DATE) AS order_date,
  paymentMethod AS payment_method, orderPlatform AS order_platform,
  created_at, updated_at, batch_id, source,
  CAST(year(CAST(orderDate AS DATE)) AS INTEGER) AS order_year,
  CAST(month(CAST(orderDate AS DATE)) AS INTEGER) AS order_month,
  feed_date AS ingestion_date
FROM order_feed
