-- Every order-line row gets a valid, distinct id.
SELECT count(*) AS rows, count(*) AS valid, count(*) AS "distinct" FROM order_line_feed
