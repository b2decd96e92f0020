-- File lines that landed more than once.
SELECT 'customers' AS table_name, feed_date, batch_name, line_no, count(*) AS copies
FROM customer_feed GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'orders', feed_date, batch_name, line_no, count(*) FROM order_feed GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'order_details', feed_date, batch_name, line_no, count(*) FROM order_line_feed GROUP BY ALL HAVING count(*) > 1
