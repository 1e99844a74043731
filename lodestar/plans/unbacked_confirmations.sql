-- Conversations that confirmed or rescheduled a booking with no stored booking.
SELECT conv_id, arg_min(ts, turn_no) AS confirmed_at
FROM (SELECT DISTINCT conv_id, turn_no, ts, event FROM chat_turns)
WHERE event IN ('booking_confirmed', 'booking_rescheduled')
  AND conv_id NOT IN (SELECT conv_id FROM bookings WHERE conv_id IS NOT NULL)
GROUP BY conv_id
