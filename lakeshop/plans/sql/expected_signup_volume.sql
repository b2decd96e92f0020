-- Expected signups per landing date of the customer feed.
WITH days AS (SELECT DISTINCT feed_date AS day FROM customer_feed),
v AS (
  SELECT day, least(30 + floor(30.0::DOUBLE * 0.02::DOUBLE * greatest(1, date_diff('day', DATE '2025-01-01', day))), 50) AS v
  FROM days
)
SELECT day, CAST(CASE WHEN isodow(day) IN (6, 7) THEN floor(v * 1.3::DOUBLE) ELSE v END AS BIGINT) AS expected FROM v
