-- Orders that fill the latest known stock up to the demand of a surge week, per stored alert.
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
    CASE WHEN count(units_sold) OVER prev >= 14 THEN median(units_sold) OVER prev END AS baseline
  FROM panel
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), log AS (
  SELECT store_id, sku_id, sale_date, arg_max(alert, scored_at) AS alert FROM surge_alert_log GROUP BY ALL
), stock AS (
  SELECT DISTINCT store_id, sku_id, snapshot_date, on_hand_units, incoming_units
  FROM stock_levels WHERE on_hand_units >= 0
), plan AS (
  SELECT l.store_id, l.sku_id, l.sale_date, s.on_hand_units, s.incoming_units, 10.5 * w.baseline AS surge_units, k.lead_time_days
  FROM (SELECT * FROM log WHERE alert) l
  ASOF LEFT JOIN stock s ON s.store_id = l.store_id AND s.sku_id = l.sku_id AND s.snapshot_date <= l.sale_date
  LEFT JOIN w ON w.store_id = l.store_id AND w.sku_id = l.sku_id AND w.sale_date = l.sale_date
  LEFT JOIN sku_catalog k ON k.sku_id = l.sku_id
)
SELECT store_id, sku_id, sale_date, on_hand_units, incoming_units, surge_units,
  CASE WHEN surge_units - on_hand_units - incoming_units IS NOT NULL
    THEN CAST(greatest(ceil(surge_units - on_hand_units - incoming_units), 0) AS BIGINT) END AS order_units,
  CAST(sale_date + to_days(CAST(lead_time_days AS INTEGER)) AS DATE) AS arrives_on
FROM plan
