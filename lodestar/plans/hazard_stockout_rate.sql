-- Stock-out rate of relevant products with and without an active nearby alert, by region.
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
), stock AS (
  SELECT DISTINCT store_id, sku_id, snapshot_date, on_hand_units, CAST(on_hand_units < 5 AS INTEGER) AS stockouts
  FROM stock_levels WHERE on_hand_units IS NOT NULL AND on_hand_units >= 0
), flagged AS (
  SELECT t.*, st.region,
         EXISTS (SELECT 1 FROM pairs p WHERE p.store_id = t.store_id AND p.distance_km < 500
                   AND t.snapshot_date - p.alert_time BETWEEN 0 AND 7) AS exposed
  FROM stock t JOIN sku_catalog k USING (sku_id) LEFT JOIN stores st USING (store_id)
  WHERE lower(trim(k.category)) IN ('water', 'battery', 'medicine')
)
SELECT region, exposed, count(*) AS snapshots, CAST(sum(stockouts) AS BIGINT) AS stockouts,
       sum(stockouts) / count(*) AS stockout_rate
FROM flagged GROUP BY region, exposed
