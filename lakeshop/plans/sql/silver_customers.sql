-- Silver customers: warehouse names, row hash, opening version stamps, split name.
SELECT
  customerId AS customer_id, email AS cust_email, phone AS cust_phone, address AS cust_address,
  city AS cust_city, state, zipcode, country AS cust_country, signup_date, op AS cdc_operation,
  created_at, updated_at, batch_id, source,
  sha256(concat_ws('', phone, address, country, city, name)) AS hash_value,
  CAST(feed_date AS TIMESTAMP) AS record_start_ts,
  TIMESTAMP '9999-12-31 00:00:00' AS record_end_ts,
  feed_date AS ingestion_date,
  CAST(1 AS INTEGER) AS active_flag,
  string_split(name, ' ')[1] AS cust_first_name,
  string_split(name, ' ')[2] AS cust_last_name
FROM customer_feed
