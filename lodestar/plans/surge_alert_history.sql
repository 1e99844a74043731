-- Outcomes of the latest stored alerts per scoring day, against the documented surge label.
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
), panel AS (
  SELECT s.store_id, s.sku_id, d.sale_date, COALESCE(c.units_sold, 0) AS units_sold
  FROM series s CROSS JOIN days d
  LEFT JOIN curated c ON c.store_id = s.store_id AND c.sku_id = s.sku_id AND c.sale_date = d.sale_date
), w AS (
  SELECT *,
    CASE WHEN count(units_sold) OVER prev >= 14 THEN median(units_sold) OVER prev END AS baseline,
    CASE WHEN count(units_sold) OVER nxt = 7 THEN CAST(sum(units_sold) OVER nxt AS BIGINT) END AS demand_next_7
  FROM panel
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
         nxt AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
), log AS (
  SELECT store_id, sku_id, sale_date, arg_max(alert, scored_at) AS alert FROM surge_alert_log GROUP BY ALL
), outcome AS (
  SELECT l.sale_date, l.alert, CAST(w.demand_next_7 > 10.5 * w.baseline AS INTEGER) AS surge_flag
  FROM log l LEFT JOIN w USING (store_id, sku_id, sale_date)
), per_day AS (
  SELECT sale_date, count(*) AS scored, count_if(alert) AS alerts,
    count_if(alert AND surge_flag = 1) AS hits, count_if(alert AND surge_flag = 0) AS false_alarms,
    count_if(NOT alert AND surge_flag = 1) AS missed
  FROM outcome GROUP BY sale_date
)
SELECT sale_date, CAST(scored AS BIGINT) AS scored, CAST(alerts AS BIGINT) AS alerts, CAST(hits AS BIGINT) AS hits,
  CAST(false_alarms AS BIGINT) AS false_alarms, CAST(missed AS BIGINT) AS missed,
  hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + missed, 0) AS recall
FROM per_day
