-- Curated sales of water, battery and medicine inside an active event within 400 km.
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
)
SELECT c.store_id, c.sku_id, c.sale_date, p.event_id, p.distance_km
FROM curated c JOIN sku_catalog k USING (sku_id) JOIN pairs p USING (store_id)
WHERE lower(trim(k.category)) IN ('water', 'battery', 'medicine')
  AND c.sale_date BETWEEN p.event_start_date AND p.event_end_date AND p.distance_km < 400
