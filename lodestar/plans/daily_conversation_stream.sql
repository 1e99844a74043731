-- Per UTC start day: conversations, confirmed ones and hand-offs.
WITH c AS (
  SELECT conv_id, min(ts) AS start, max(CASE WHEN event = 'booking_confirmed' THEN 1 ELSE 0 END) AS confirmed,
         max(CASE WHEN event = 'handoff' THEN 1 ELSE 0 END) AS handoff
  FROM chat_turns GROUP BY conv_id
)
SELECT CAST(timezone('UTC', start) AS DATE) AS day, count(*) AS conversations, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(handoff) AS BIGINT) AS handoffs
FROM c GROUP BY 1
