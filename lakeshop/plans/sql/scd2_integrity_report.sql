-- Keys of the classic customer history with several active versions,
-- inverted intervals or overlapping versions.  Replayed from an empty
-- dimension, a version opened on a day is closed by the key's next later
-- U or D day, one second before that day starts.
WITH ranked AS (
  SELECT customerId, feed_date, op,
         row_number() OVER (PARTITION BY customerId, feed_date
                            ORDER BY updated_at DESC, batch_name DESC, line_no DESC) AS rn
  FROM customer_feed
), ev AS (
  SELECT customerId AS k, feed_date AS d, op FROM ranked WHERE rn = 1 AND op IN ('I', 'U', 'D')
), v AS (
  SELECT a.k, CAST(a.d AS TIMESTAMP) AS s,
         coalesce((SELECT CAST(min(b.d) AS TIMESTAMP) - INTERVAL 1 SECOND FROM ev b
                   WHERE b.k = a.k AND b.d > a.d AND b.op IN ('U', 'D')), TIMESTAMP '9999-12-31') AS e
  FROM ev a WHERE a.op IN ('I', 'U')
), per AS (
  SELECT k, count(*) FILTER (WHERE e = TIMESTAMP '9999-12-31') AS active_versions,
         count(*) FILTER (WHERE e < s) AS inverted
  FROM v GROUP BY k
), ov AS (
  SELECT a.k, count(*) AS overlaps FROM v a JOIN v b
    ON a.k = b.k AND (a.s < b.s OR (a.s = b.s AND a.e < b.e)) AND a.e >= a.s AND b.e >= b.s
       AND a.s <= b.e AND b.s <= a.e
  GROUP BY a.k
)
SELECT per.k AS customer_id, per.active_versions, per.inverted, coalesce(ov.overlaps, 0) AS overlaps
FROM per LEFT JOIN ov ON ov.k = per.k
WHERE per.active_versions > 1 OR per.inverted > 0 OR coalesce(ov.overlaps, 0) > 0
