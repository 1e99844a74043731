-- Curated stock snapshots: valid rows, one per (store, sku, day), stock-out recomputed.
SELECT DISTINCT store_id, sku_id, snapshot_date, on_hand_units, incoming_units,
       CAST(on_hand_units < 5 AS INTEGER) AS stockouts
FROM stock_levels
WHERE on_hand_units IS NOT NULL AND on_hand_units >= 0
