-- Task success, escalation, containment, abandonment, satisfaction and safety rates.
WITH t AS (SELECT DISTINCT conv_id, turn_no, role, event, csat FROM chat_turns),
c AS (
  SELECT conv_id,
         max(CASE WHEN role = 'system' AND event IN ('booking_confirmed', 'booking_rescheduled', 'booking_cancelled') THEN 1 ELSE 0 END) AS success,
         max(CASE WHEN event = 'handoff' THEN 1 ELSE 0 END) AS handoff,
         max(CASE WHEN event = 'abandoned' THEN 1 ELSE 0 END) AS abandoned,
         max(CASE WHEN event = 'safety_flag' THEN 1 ELSE 0 END) AS safety
  FROM t GROUP BY conv_id
)
SELECT count(*) AS conversations, avg(success) AS task_success_rate, avg(handoff) AS escalation_rate,
       1 - avg(handoff) AS containment_rate, avg(abandoned) AS abandon_rate,
       (SELECT avg(csat) FROM t WHERE event = 'survey' AND csat IS NOT NULL) AS mean_csat,
       (SELECT count(*) FROM t WHERE event = 'survey' AND csat IS NOT NULL) AS csat_responses,
       avg(safety) AS safety_flag_rate
FROM c
