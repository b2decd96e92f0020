-- Per customer: change codes carried by the feed, exact repeats counted once.
WITH once AS (SELECT DISTINCT * FROM customer_feed)
SELECT customerId,
       CAST(sum(CASE WHEN op = 'I' THEN 1 ELSE 0 END) AS BIGINT) AS inserts,
       CAST(sum(CASE WHEN op = 'U' THEN 1 ELSE 0 END) AS BIGINT) AS updates,
       CAST(sum(CASE WHEN op = 'D' THEN 1 ELSE 0 END) AS BIGINT) AS deletes,
       CAST(sum(CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 1 ELSE 0 END) AS BIGINT) AS other_ops,
       min(feed_date) AS first_feed, max(feed_date) AS last_feed
FROM once GROUP BY customerId
