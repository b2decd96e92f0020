-- Actual new customers per day (first row an insert) against the signup model.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customerId ORDER BY feed_date, updated_at, batch_name, line_no) AS rn
  FROM customer_feed
), actual AS (
  SELECT feed_date AS day, count(*) AS actual FROM firsts WHERE rn = 1 AND op = 'I' GROUP BY 1
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-02', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), v AS (
  SELECT day, least(30 + floor(30.0::DOUBLE * 0.02::DOUBLE * greatest(1, date_diff('day', DATE '2025-01-01', day))), 50) AS v
  FROM days
), e AS (
  SELECT day, CAST(CASE WHEN isodow(day) IN (6, 7) THEN floor(v * 1.3::DOUBLE) ELSE v END AS BIGINT) AS expected FROM v
)
SELECT e.day, coalesce(a.actual, 0) AS actual, e.expected, coalesce(a.actual, 0) / e.expected::DOUBLE AS ratio
FROM e LEFT JOIN actual a ON a.day = e.day
