-- Orders per basket size over the facts, and their share.
WITH fo AS (
  SELECT orderId AS order_id FROM (
    SELECT orderId, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_feed
  ) WHERE rn = 1
), fl AS (
  SELECT orderId AS order_id FROM (
    SELECT orderId, row_number() OVER (PARTITION BY orderDetailId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_line_feed
  ) WHERE rn = 1
), sizes AS (
  SELECT fo.order_id, count(fl.order_id) AS lines FROM fo LEFT JOIN fl ON fl.order_id = fo.order_id GROUP BY fo.order_id
)
SELECT lines, count(*) AS orders, count(*) / (SELECT count(*) FROM fo)::DOUBLE AS share FROM sizes GROUP BY lines
