-- Median turns and seconds to the first booking_confirmed turn.
WITH t AS (SELECT DISTINCT conv_id, turn_no, ts, event FROM chat_turns),
c AS (
  SELECT conv_id, min(ts) AS start_ts,
         arg_min(turn_no, turn_no) FILTER (WHERE event = 'booking_confirmed') AS turns,
         arg_min(ts, turn_no) FILTER (WHERE event = 'booking_confirmed') AS at_ts
  FROM t GROUP BY conv_id
)
SELECT count(*) AS booked_conversations, CAST(median(turns) AS DOUBLE) AS median_turns,
       median((epoch_us(at_ts) - epoch_us(start_ts)) / 1e6) AS median_seconds
FROM c WHERE turns IS NOT NULL
