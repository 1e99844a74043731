-- Weekday (Monday 0) and units one and seven days earlier on the dense panel.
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
)
SELECT store_id, sku_id, sale_date, CAST(isodow(sale_date) - 1 AS INTEGER) AS dow,
       lag(units_sold, 1) OVER w AS units_lag1, lag(units_sold, 7) OVER w AS units_lag7
FROM panel WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY sale_date)
