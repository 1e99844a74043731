-- The label as coded: 7-day sum over t-5 .. t+1 against 10.5 x trailing median, missing counted as 0.
-- The panel's first day is in no sum, so the first six days have none.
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
    CASE WHEN count(units_sold) OVER cod = 7 AND row_number() OVER (PARTITION BY store_id, sku_id ORDER BY sale_date) > 6 THEN CAST(sum(units_sold) OVER cod AS BIGINT) END AS demand_coded
  FROM panel
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
         cod AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 5 PRECEDING AND 1 FOLLOWING)
)
SELECT store_id, sku_id, sale_date, CAST(baseline AS DOUBLE) AS baseline, demand_coded,
       CAST(coalesce(demand_coded > 10.5 * baseline, false) AS INTEGER) AS surge_flag
FROM w
