-- Business day since launch and new-product / repricing flags per landing date.
WITH dates AS (
  SELECT feed_date FROM customer_feed UNION SELECT feed_date FROM product_files
  UNION SELECT feed_date FROM order_feed UNION SELECT feed_date FROM order_line_feed
), numbered AS (
  SELECT feed_date, CAST(greatest(1, date_diff('day', DATE '2025-01-01', feed_date)) AS INTEGER) AS business_day
  FROM dates
)
SELECT feed_date, business_day, business_day % 7 = 0 AS new_product_day, business_day % 7 = 3 AS repricing_day
FROM numbered
