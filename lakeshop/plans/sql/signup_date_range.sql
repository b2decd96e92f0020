-- Customers, earliest and latest signup date, and customers without one.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
)
SELECT count(*) AS customers, min(signup_date) AS first_signup, max(signup_date) AS last_signup,
       CAST(sum(CASE WHEN signup_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM ranked WHERE rn = 1
