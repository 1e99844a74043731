-- Per-class precision, recall, F1 and support at trend >= 1.5 on test rows.
WITH valid AS (
  SELECT * FROM daily_sales WHERE units_sold IS NOT NULL AND units_sold >= 0
), curated AS (
  SELECT store_id, sku_id, sale_date, arg_max(units_sold, loaded_at) AS units_sold
  FROM valid GROUP BY store_id, sku_id, sale_date
), span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM curated
), series AS (SELECT DISTINCT store_id, sku_id FROM curated
), days AS (
  SELECT CAST(d AS DATE) AS sale_date FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), panel AS (
  SELECT s.store_id, s.sku_id, d.sale_date, COALESCE(c.units_sold, 0) AS units_sold
  FROM series s CROSS JOIN days d
  LEFT JOIN curated c ON c.store_id = s.store_id AND c.sku_id = s.sku_id AND c.sale_date = d.sale_date
), w AS (
  SELECT *,
    CASE WHEN count(units_sold) OVER prev >= 14 THEN median(units_sold) OVER prev END AS baseline,
    CASE WHEN count(units_sold) OVER nxt = 7 THEN sum(units_sold) OVER nxt END AS demand_next_7,
    CASE WHEN count(units_sold) OVER r7 = 7 THEN avg(units_sold) OVER r7 END AS roll7_mean
  FROM panel
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
         nxt AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING),
         r7 AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), rows AS (
  SELECT store_id, sku_id, sale_date, CAST(demand_next_7 > 10.5 * baseline AS INTEGER) AS surge_flag,
         roll7_mean / (baseline + 0.000001) AS trend
  FROM w WHERE baseline IS NOT NULL AND roll7_mean IS NOT NULL AND demand_next_7 IS NOT NULL
), cut AS (SELECT quantile_cont(epoch(sale_date) / 86400, 0.75) AS c FROM rows
), split AS (
  SELECT rows.*, epoch(sale_date) / 86400 <= cut.c AS is_train FROM rows, cut
), t AS (SELECT surge_flag AS label, CAST(trend >= 1.5 AS INTEGER) AS pred FROM split WHERE NOT is_train),
m AS (
  SELECT CAST(count(*) FILTER (WHERE label = 1 AND pred = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND pred = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label = 1 AND pred = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE label = 0 AND pred = 0) AS DOUBLE) AS tn FROM t
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
         tp + fp + fn + tn AS n FROM m
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
         CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
         CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS acc FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
                 (f0 * (tn + fp) + f1 * (tp + fn)) / n, CAST(n AS BIGINT) FROM f
