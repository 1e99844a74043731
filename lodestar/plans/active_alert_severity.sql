-- Per store and panel day: highest severity of alerts 0-7 days old within 500 km, else 0.
WITH events AS (
  SELECT event_id, arg_max(event_type, issued_at) AS event_type, arg_max(event_start_date, issued_at) AS event_start_date,
         arg_max(event_end_date, issued_at) AS event_end_date, arg_max(alert_time, issued_at) AS alert_time,
         arg_max(event_lat, issued_at) AS event_lat, arg_max(event_lon, issued_at) AS event_lon,
         arg_max(severity, issued_at) AS severity
  FROM hazard_alerts
  WHERE event_lat IS NOT NULL AND event_lon IS NOT NULL AND severity IS NOT NULL
    AND NOT coalesce(event_end_date < event_start_date, false)
  GROUP BY event_id
), stores AS (SELECT DISTINCT store_id, store_lat, store_lon, region FROM store_sites
), pairs AS (
  SELECT s.store_id, e.*, 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(e.event_lat - s.store_lat) / 2), 2) + cos(radians(s.store_lat)) * cos(radians(e.event_lat)) * pow(sin(radians(e.event_lon - s.store_lon) / 2), 2)))) AS distance_km FROM stores s CROSS JOIN events e
), curated AS (
  SELECT store_id, sku_id, sale_date, arg_max(units_sold, loaded_at) AS units_sold
  FROM daily_sales WHERE units_sold IS NOT NULL AND units_sold >= 0 GROUP BY store_id, sku_id, sale_date
), span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM curated
), store_days AS (
  SELECT DISTINCT c.store_id, CAST(d AS DATE) AS sale_date
  FROM (SELECT DISTINCT store_id FROM curated) c, span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT d.store_id, d.sale_date, CAST(coalesce(max(p.severity), 0) AS DOUBLE) AS active_severity
FROM store_days d LEFT JOIN pairs p ON p.store_id = d.store_id AND p.distance_km < 500
  AND d.sale_date - p.alert_time BETWEEN 0 AND 7
GROUP BY d.store_id, d.sale_date
