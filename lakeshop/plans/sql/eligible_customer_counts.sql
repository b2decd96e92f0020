-- Customers signed up by each day of 2025, keeping days with at least 100.
WITH signups AS (
  SELECT customerId, min(signup_date) AS signup FROM customer_feed GROUP BY customerId
), days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)
), counted AS (
  SELECT day, (SELECT count(*) FROM signups WHERE signup <= day) AS eligible FROM days
)
SELECT day, eligible FROM counted WHERE eligible >= 100
