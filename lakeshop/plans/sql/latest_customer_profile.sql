-- Each customer's latest feed row.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
)
SELECT customerId, name, email, phone, address, city, state, zipcode, country, signup_date, op,
       feed_date, updated_at
FROM ranked WHERE rn = 1
