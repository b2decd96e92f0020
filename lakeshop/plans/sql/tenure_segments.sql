-- Tenure segment and propensity of every current customer with a signup date.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), d AS (
  SELECT customerId, CAST(date_diff('day', signup_date, DATE '2026-01-01') AS INTEGER) AS days
  FROM ranked WHERE rn = 1 AND signup_date IS NOT NULL
)
SELECT customerId, days,
  CASE WHEN days BETWEEN 0 AND 30 THEN 'New' WHEN days BETWEEN 31 AND 180 THEN 'Active'
       WHEN days BETWEEN 181 AND 365 THEN 'Loyal' WHEN days BETWEEN 366 AND 730 THEN 'At Risk'
       WHEN days BETWEEN 731 AND 9999 THEN 'Dormant' END AS segment,
  CASE WHEN days BETWEEN 0 AND 30 THEN 0.15 WHEN days BETWEEN 31 AND 180 THEN 0.08
       WHEN days BETWEEN 181 AND 365 THEN 0.12 WHEN days BETWEEN 366 AND 730 THEN 0.03
       WHEN days BETWEEN 731 AND 9999 THEN 0.01 ELSE 0.05 END::DOUBLE AS propensity
FROM d
