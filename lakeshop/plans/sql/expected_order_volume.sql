-- Expected orders per day of 2025, truncating after every calendar multiplier.
WITH signups AS (
  SELECT customerId, min(signup_date) AS signup FROM customer_feed GROUP BY customerId
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), c AS (
  SELECT day, (SELECT count(*) FROM signups WHERE signup <= day) AS customers FROM days
), v0 AS (SELECT day, customers, floor(customers * 0.003::DOUBLE) AS v FROM c
), v1 AS (SELECT day, customers, CASE WHEN isodow(day) IN (6, 7) THEN floor(v * 1.5::DOUBLE) ELSE v END AS v FROM v0
), v2 AS (SELECT day, customers, CASE WHEN day(day) >= 25 THEN floor(v * 1.3::DOUBLE) ELSE v END AS v FROM v1
), v3 AS (SELECT day, customers, CASE WHEN month(day) IN (10, 11, 12) THEN floor(v * 1.8::DOUBLE) ELSE v END AS v FROM v2
), f AS (
  SELECT day, customers, v, CASE strftime(day, '%m-%d')
         WHEN '01-01' THEN 2.0 WHEN '02-14' THEN 1.8 WHEN '03-08' THEN 1.5 WHEN '05-01' THEN 1.4
         WHEN '07-15' THEN 1.9 WHEN '08-15' THEN 1.6 WHEN '10-02' THEN 1.5 WHEN '11-11' THEN 2.5
         WHEN '11-29' THEN 2.2 WHEN '12-25' THEN 1.7 END::DOUBLE AS factor FROM v3
)
SELECT day, customers, CAST(greatest(1, CASE WHEN factor IS NULL THEN v ELSE floor(v * factor) END) AS BIGINT) AS expected
FROM f
