-- Monthly signup cohorts: buyers, orders and buyers within 30 days of signup.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), cust AS (SELECT customerId, signup_date FROM ranked WHERE rn = 1 AND signup_date IS NOT NULL
), fo AS (
  SELECT customerId AS cust, CAST(orderDate AS DATE) AS order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS rn FROM order_feed
  ) WHERE rn = 1
), per AS (SELECT cust, count(*) AS n, min(order_date) AS first_order FROM fo GROUP BY cust)
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort, count(*) AS customers,
       CAST(count(per.n) AS BIGINT) AS buyers, CAST(coalesce(sum(per.n), 0) AS BIGINT) AS orders,
       CAST(sum(CASE WHEN per.first_order <= signup_date + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS BIGINT) AS quick_buyers
FROM cust LEFT JOIN per ON per.cust = cust.customerId GROUP BY 1
