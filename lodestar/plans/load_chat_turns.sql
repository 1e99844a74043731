-- One row per conversation turn.
SELECT DISTINCT conv_id, turn_no, ts, role, text, event, csat FROM chat_turns
