-- The stream-merged sales table equals the batch curation. Curated sales: valid rows only, latest loaded_at per (store, sku, day), revenue recomputed.
WITH valid AS (
  SELECT * FROM daily_sales WHERE units_sold IS NOT NULL AND units_sold >= 0
), latest AS (
  SELECT store_id, sku_id, sale_date,
         arg_max(struct_pack(units_sold, price, promo_flag, loaded_at), loaded_at) AS r
  FROM valid GROUP BY store_id, sku_id, sale_date
)
SELECT store_id, sku_id, sale_date, r.units_sold AS units_sold, r.price AS price, r.promo_flag AS promo_flag,
       round(r.units_sold * r.price, 2) AS revenue, r.loaded_at AS loaded_at
FROM latest
