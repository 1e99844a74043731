-- Gap-free daily panel of curated sales, zero-filled, over the global span.
WITH valid AS (
  SELECT * FROM daily_sales WHERE units_sold IS NOT NULL AND units_sold >= 0
), curated AS (
  SELECT store_id, sku_id, sale_date, arg_max(units_sold, loaded_at) AS units_sold
  FROM valid GROUP BY store_id, sku_id, sale_date
), span AS (
  SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM curated
), series AS (
  SELECT DISTINCT store_id, sku_id FROM curated
), days AS (
  SELECT CAST(d AS DATE) AS sale_date FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.store_id, s.sku_id, d.sale_date,
       CAST(d.sale_date - (SELECT lo FROM span) AS INTEGER) AS position,
       COALESCE(c.units_sold, 0) AS units_sold,
       c.units_sold IS NULL AS is_filled
FROM series s CROSS JOIN days d
LEFT JOIN curated c ON c.store_id = s.store_id AND c.sku_id = s.sku_id AND c.sale_date = d.sale_date
