-- Recent demand over baseline, and stock cover days, per dense panel row.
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
), stock AS (
  SELECT DISTINCT store_id, sku_id, snapshot_date AS sale_date, on_hand_units
  FROM stock_levels WHERE on_hand_units IS NOT NULL AND on_hand_units >= 0
), w AS (
  SELECT p.*, s.on_hand_units,
    CASE WHEN count(units_sold) OVER prev >= 14 THEN median(units_sold) OVER prev END AS baseline,
    CASE WHEN count(units_sold) OVER r7 = 7 THEN avg(units_sold) OVER r7 END AS roll7_mean
  FROM panel p LEFT JOIN stock s USING (store_id, sku_id, sale_date)
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
         r7 AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, sku_id, sale_date, on_hand_units,
       roll7_mean / (baseline + 0.000001) AS trend,
       on_hand_units / (roll7_mean + 0.000001) AS stock_cover_days
FROM w
