-- One row per product with category trimmed and lower-cased.
SELECT sku_id, sku_name, lower(trim(category)) AS category, brand, unit_size, lead_time_days FROM sku_catalog
