-- Assistant bookings checked against the calendar.
SELECT b.booking_id, s.slot_id IS NOT NULL AS slot_exists,
       coalesce(s.slot_id IS NOT NULL AND s.clinic_id = b.clinic_id AND s.slot_start = b.booked_start, false) AS slot_matches,
       b.requested_start = b.booked_start AS matches_request,
       b.confirmation_code IS NOT NULL AS confirmed,
       coalesce(s.slot_id IS NOT NULL AND s.clinic_id = b.clinic_id AND s.slot_start = b.booked_start, false)
         AND b.confirmation_code IS NOT NULL AS grounded
FROM bookings b LEFT JOIN clinic_slots s USING (slot_id)
WHERE b.channel = 'bot'
