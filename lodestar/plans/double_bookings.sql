-- Every booking of a slot but the first, among those not cancelled.
WITH held AS (
  SELECT *, first_value(booking_id) OVER (PARTITION BY slot_id ORDER BY created_at, booking_id) AS kept_booking_id
  FROM bookings WHERE status IS DISTINCT FROM 'cancelled'
)
SELECT booking_id, slot_id, clinic_id, channel, booked_start, kept_booking_id FROM held WHERE booking_id <> kept_booking_id
