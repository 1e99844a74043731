-- Balanced class weights over the training rows.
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
), c AS (SELECT surge_flag, count(*) AS n FROM split WHERE is_train GROUP BY surge_flag)
SELECT surge_flag, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight FROM c
