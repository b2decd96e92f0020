-- Line fact: each line id once, from its first arrival.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY orderDetailId ORDER BY feed_date, batch_name, line_no) AS rn
  FROM order_line_feed
)
SELECT orderDetailId AS order_details_id, orderId AS order_id, productId AS product_id,
       Quantity AS product_quantity, feed_date AS ingestion_date
FROM ranked WHERE rn = 1
