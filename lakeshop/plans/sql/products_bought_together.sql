-- Pairs of products that share an order, in the order lines as they first arrived.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY orderDetailId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_line_feed
), baskets AS (
  SELECT DISTINCT orderId, productId FROM firsts WHERE rn = 1
), products AS (
  SELECT productId, count(*) AS orders FROM baskets GROUP BY 1
), pairs AS (
  SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.orderId = b.orderId AND a.productId < b.productId GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together * (SELECT count(DISTINCT orderId) FROM baskets) AS DOUBLE) / (a.orders * b.orders) AS lift
FROM pairs JOIN products a ON a.productId = product_a JOIN products b ON b.productId = product_b
