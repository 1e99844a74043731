-- One row per store with store_type trimmed and lower-cased.
SELECT DISTINCT store_id, store_name, store_lat, store_lon, store_size, lower(trim(store_type)) AS store_type,
       region, urban_rural, opened_date
FROM store_sites
