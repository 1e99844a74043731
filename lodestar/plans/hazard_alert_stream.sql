-- The stream-maintained event table equals the batch one. Current version of each hazard event among valid issues, event_type normalised.
WITH valid AS (
  SELECT * FROM hazard_alerts
  WHERE event_lat IS NOT NULL AND event_lon IS NOT NULL AND severity IS NOT NULL
    AND NOT coalesce(event_end_date < event_start_date, false)
)
SELECT event_id, max(issued_at) AS issued_at,
       lower(trim(arg_max(event_type, issued_at))) AS event_type,
       arg_max(event_start_date, issued_at) AS event_start_date,
       arg_max(event_end_date, issued_at) AS event_end_date,
       arg_max(alert_time, issued_at) AS alert_time,
       arg_max(event_lat, issued_at) AS event_lat,
       arg_max(event_lon, issued_at) AS event_lon,
       arg_max(severity, issued_at) AS severity
FROM valid GROUP BY event_id
