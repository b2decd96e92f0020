WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY feed_date, batch_name, line_no) AS n
    FROM (SELECT DISTINCT * FROM order_feed)
), later AS (
    SELECT orderId, count(*) AS corrections, max(n) AS last_n
    FROM arrivals WHERE n > 1 AND op = 'U' GROUP BY orderId
), orders_now AS (
    SELECT s.*, f.feed_date AS first_date, coalesce(l.corrections, 0) AS corrections
    FROM arrivals f
    LEFT JOIN later l ON l.orderId = f.orderId
    JOIN arrivals s ON s.orderId = f.orderId AND s.n = coalesce(l.last_n, 1)
    WHERE f.n = 1
)
SELECT orderId AS order_id, customerId AS order_customer_id, CAST(orderDate AS DATE) AS order_date,
       CAST(NULL AS VARCHAR) AS order_status, paymentMethod AS payment_method, orderPlatform AS order_platform,
       CAST(year(orderDate) AS INTEGER) AS order_year, CAST(month(orderDate) AS INTEGER) AS order_month,
       first_date AS ingestion_date, corrections
FROM orders_now
