-- Order headers that break a validation rule, with the rules they break.
WITH known AS (SELECT DISTINCT customerId FROM customer_feed),
tagged AS (
  SELECT o.*, k.customerId IS NULL AS unknown_customer FROM order_feed o LEFT JOIN known k ON k.customerId = o.customerId
), reasons AS (
  SELECT feed_date, batch_name, line_no, orderId,
    list_filter([
      CASE WHEN orderId IS NULL THEN 'null_key' END,
      CASE WHEN orderDate IS NULL THEN 'null_date' END,
      CASE WHEN unknown_customer THEN 'unknown_customer' END,
      CASE WHEN paymentMethod IS NULL OR paymentMethod NOT IN ('Credit Card', 'Debit Card', 'UPI', 'Net Banking', 'Cash on Delivery', 'Wallet') THEN 'bad_payment' END,
      CASE WHEN orderPlatform IS NULL OR orderPlatform NOT IN ('Mobile App', 'Website', 'Mobile Web', 'Partner API') THEN 'bad_platform' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM tagged
)
SELECT * FROM reasons WHERE len(reasons) > 0
