-- Silver orders in written order with their positions.
SELECT row_number() OVER (ORDER BY CAST(orderDate AS DATE) DESC NULLS LAST, orderId ASC, feed_date DESC) AS position,
       orderId AS order_id, CAST(orderDate AS DATE) AS order_date, feed_date AS ingestion_date
FROM order_feed
