-- Orders and buyers per tenure segment against its propensity.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), d AS (
  SELECT customerId, date_diff('day', signup_date, DATE '2026-01-01') AS days
  FROM ranked WHERE rn = 1 AND signup_date IS NOT NULL
), seg AS (
  SELECT customerId,
    CASE WHEN days BETWEEN 0 AND 30 THEN 'New' WHEN days BETWEEN 31 AND 180 THEN 'Active'
         WHEN days BETWEEN 181 AND 365 THEN 'Loyal' WHEN days BETWEEN 366 AND 730 THEN 'At Risk'
         WHEN days BETWEEN 731 AND 9999 THEN 'Dormant' END AS segment,
    CASE WHEN days BETWEEN 0 AND 30 THEN 0.15 WHEN days BETWEEN 31 AND 180 THEN 0.08
         WHEN days BETWEEN 181 AND 365 THEN 0.12 WHEN days BETWEEN 366 AND 730 THEN 0.03
         WHEN days BETWEEN 731 AND 9999 THEN 0.01 ELSE 0.05 END::DOUBLE AS propensity
  FROM d
), fo AS (
  SELECT customerId AS cust FROM (
    SELECT customerId, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_feed
  ) WHERE rn = 1
), per AS (SELECT cust, count(*) AS n FROM fo GROUP BY cust)
SELECT segment, count(*) AS customers, CAST(count(per.n) AS BIGINT) AS buyers,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS orders,
       coalesce(sum(per.n), 0) / count(*)::DOUBLE AS rate, any_value(propensity) AS propensity
FROM seg LEFT JOIN per ON per.cust = seg.customerId GROUP BY segment
