-- Weekend, month-end, holiday-season and sale-event factor of each order date.
WITH days AS (SELECT DISTINCT CAST(orderDate AS DATE) AS order_day FROM order_feed WHERE orderDate IS NOT NULL)
SELECT order_day, isodow(order_day) IN (6, 7) AS weekend, day(order_day) >= 25 AS month_end,
       month(order_day) IN (10, 11, 12) AS holiday_season,
       CASE strftime(order_day, '%m-%d')
         WHEN '01-01' THEN 2.0 WHEN '02-14' THEN 1.8 WHEN '03-08' THEN 1.5 WHEN '05-01' THEN 1.4
         WHEN '07-15' THEN 1.9 WHEN '08-15' THEN 1.6 WHEN '10-02' THEN 1.5 WHEN '11-11' THEN 2.5
         WHEN '11-29' THEN 2.2 WHEN '12-25' THEN 1.7 END::DOUBLE AS sale_factor
FROM days
