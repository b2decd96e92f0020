-- Silver order details: warehouse names and load date, every row kept.
SELECT
  orderDetailId AS order_details_id, orderId AS order_id, productId AS product_id,
  Quantity AS product_quantity, created_at, updated_at, batch_id, source,
  feed_date AS ingestion_date
FROM order_line_feed
