"""Declared schemas of the raw feeds. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B, TS, DT = (
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.StringType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORE_SITES = _struct(
    ("store_id", L), ("store_name", S), ("store_lat", D), ("store_lon", D),
    ("store_size", L), ("store_type", S), ("region", S), ("urban_rural", S),
    ("opened_date", DT),
)
SKU_CATALOG = _struct(
    ("sku_id", L), ("sku_name", S), ("category", S), ("brand", S),
    ("unit_size", L), ("lead_time_days", L),
)
DAILY_SALES = _struct(
    ("store_id", L), ("sku_id", L), ("sale_date", DT), ("units_sold", L),
    ("price", D), ("promo_flag", B), ("revenue", D), ("loaded_at", TS),
)
STOCK_LEVELS = _struct(
    ("store_id", L), ("sku_id", L), ("snapshot_date", DT), ("on_hand_units", L),
    ("incoming_units", L), ("stockouts", I), ("reported_at", TS),
)
HAZARD_ALERTS = _struct(
    ("event_id", L), ("issued_at", TS), ("event_type", S), ("event_start_date", DT),
    ("event_end_date", DT), ("alert_time", DT), ("event_lat", D), ("event_lon", D),
    ("severity", L), ("description", S),
)
HAZARD_AREAS = _struct(("event_id", L), ("published_at", TS), ("area", T.ArrayType(_struct(("lat", D), ("lon", D)))))
SURGE_ALERT_LOG = _struct(
    ("store_id", L), ("sku_id", L), ("sale_date", DT), ("probability", D), ("alert", B), ("scored_at", TS),
)
TOPIC_SHEET = _struct(
    ("row_index", L), ("category", S), ("topic", S), ("updated_date", S), ("blog_link", S),
)
RUBRIC = _struct(("relevance", I), ("structure", I), ("grounding", I), ("readability", I))
DRAFT_POSTS = _struct(
    ("post_id", L), ("row_index", L), ("title", S), ("body", S), ("source_notes", S),
    ("created_at", TS), ("rubric", RUBRIC), ("human_verdict", S),
)
FAQ_ENTRIES = _struct(
    ("faq_id", L), ("doc_name", S), ("section", S), ("body", S), ("updated_at", TS),
)
FAQ_QUESTIONS = _struct(
    ("question_id", L), ("question", S), ("expected_faq_id", L), ("expected_pair_no", I),
    ("asked_at", TS),
)
RESEARCH_NOTES = _struct(("note_id", L), ("body", S), ("written_at", TS))
RESEARCH_QUESTIONS = _struct(("question_id", L), ("question", S), ("asked_at", TS))
CHAT_TURNS = _struct(
    ("conv_id", L), ("turn_no", I), ("ts", TS), ("role", S), ("text", S), ("event", S),
    ("csat", I),
)
CLINIC_SLOTS = _struct(
    ("slot_id", L), ("clinic_id", L), ("doctor_code", S), ("slot_start", TS),
    ("slot_minutes", I), ("is_open", B),
)
BOOKINGS = _struct(
    ("booking_id", L), ("conv_id", L), ("slot_id", L), ("clinic_id", L),
    ("requested_start", TS), ("booked_start", TS), ("channel", S),
    ("confirmation_code", S), ("status", S), ("created_at", TS),
)

RAW = {
    "store_sites": STORE_SITES,
    "sku_catalog": SKU_CATALOG,
    "daily_sales": DAILY_SALES,
    "stock_levels": STOCK_LEVELS,
    "hazard_alerts": HAZARD_ALERTS,
    "hazard_areas": HAZARD_AREAS,
    "surge_alert_log": SURGE_ALERT_LOG,
    "topic_sheet": TOPIC_SHEET,
    "draft_posts": DRAFT_POSTS,
    "faq_entries": FAQ_ENTRIES,
    "faq_questions": FAQ_QUESTIONS,
    "research_notes": RESEARCH_NOTES,
    "research_questions": RESEARCH_QUESTIONS,
    "chat_turns": CHAT_TURNS,
    "clinic_slots": CLINIC_SLOTS,
    "bookings": BOOKINGS,
}
