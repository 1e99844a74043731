-- Surge rate of labelled days with and without an active nearby alert, by product category.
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
    CASE WHEN count(units_sold) OVER nxt = 7 THEN sum(units_sold) OVER nxt END AS demand_next_7
  FROM panel
  WINDOW prev AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
         nxt AS (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
), labelled AS (
  SELECT store_id, sku_id, sale_date, CAST(demand_next_7 > 10.5 * baseline AS INTEGER) AS surge_flag
  FROM w WHERE baseline IS NOT NULL AND demand_next_7 IS NOT NULL
), events AS (
  SELECT event_id, arg_max(alert_time, issued_at) AS alert_time, arg_max(event_lat, issued_at) AS event_lat,
         arg_max(event_lon, issued_at) AS event_lon, arg_max(severity, issued_at) AS severity
  FROM hazard_alerts
  WHERE event_lat IS NOT NULL AND event_lon IS NOT NULL AND severity IS NOT NULL
    AND NOT coalesce(event_end_date < event_start_date, false)
  GROUP BY event_id
), near AS (
  SELECT s.store_id, e.alert_time
  FROM (SELECT DISTINCT store_id, store_lat, store_lon FROM store_sites) s CROSS JOIN events e
  WHERE 2 * 6371.0 * asin(least(1, sqrt(pow(sin(radians(e.event_lat - s.store_lat) / 2), 2)
        + cos(radians(s.store_lat)) * cos(radians(e.event_lat)) * pow(sin(radians(e.event_lon - s.store_lon) / 2), 2)))) < 500
)
SELECT lower(trim(k.category)) AS category,
       EXISTS (SELECT 1 FROM near n WHERE n.store_id = l.store_id AND l.sale_date - n.alert_time BETWEEN 0 AND 7) AS exposed,
       count(*) AS n_rows, CAST(sum(surge_flag) AS BIGINT) AS n_surges, sum(surge_flag) / count(*) AS surge_rate
FROM labelled l LEFT JOIN sku_catalog k USING (sku_id)
GROUP BY ALL
