-- The customer feed comes back from Bronze unchanged.
SELECT * FROM customer_feed
