-- No-show, cancellation and attendance rates by booking channel.
SELECT channel, count(*) AS bookings, avg(CASE WHEN status = 'no_show' THEN 1.0 ELSE 0 END) AS no_show_rate,
       avg(CASE WHEN status = 'cancelled' THEN 1.0 ELSE 0 END) AS cancel_rate,
       avg(CASE WHEN status = 'attended' THEN 1.0 ELSE 0 END) AS attended_rate
FROM bookings GROUP BY channel
