-- NULL or repeated primary keys of the order and order-line feeds.
SELECT 'orders' AS table_name, orderId AS key_value, count(*) AS rows,
       CASE WHEN orderId IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM order_feed GROUP BY orderId HAVING orderId IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_details', orderDetailId, count(*),
       CASE WHEN orderDetailId IS NULL THEN 'null' ELSE 'duplicate' END
FROM order_line_feed GROUP BY orderDetailId HAVING orderDetailId IS NULL OR count(*) > 1
