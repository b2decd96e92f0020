-- Whether each current customer's email is derived from the name.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerId
                               ORDER BY feed_date DESC, updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), p AS (
  SELECT customerId, email, replace(replace(lower(trim(name, ' ')), ' ', '.'), '-', '') AS expected_prefix
  FROM ranked WHERE rn = 1 AND name IS NOT NULL AND email IS NOT NULL
)
SELECT customerId, expected_prefix,
  coalesce(starts_with(email, expected_prefix)
    AND regexp_full_match(substr(email, length(expected_prefix) + 1), '([0-9]{1,3}|\.[0-9]{2}|_[0-9]{1,2})?@(.|\n)+'), false) AS matches
FROM p
