-- Per UTC arrival day: rows, exact repeats, corrections, late rows and bad rows of the sales feed.
WITH d AS (SELECT DISTINCT * FROM daily_sales),
firsts AS (SELECT store_id, sku_id, sale_date, min(loaded_at) AS first_load FROM d GROUP BY ALL),
dist AS (
  SELECT CAST(timezone('UTC', d.loaded_at) AS DATE) AS arrival_day, count(*) AS n_distinct,
         count(*) FILTER (WHERE d.loaded_at > f.first_load) AS corrections
  FROM d JOIN firsts f USING (store_id, sku_id, sale_date) GROUP BY 1
),
allrows AS (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS arrival_day, count(*) AS rows,
         count(*) FILTER (WHERE timezone('UTC', loaded_at) > CAST(sale_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late,
         count(*) FILTER (WHERE units_sold IS NULL OR units_sold < 0) AS bad
  FROM daily_sales GROUP BY 1
)
SELECT a.arrival_day, a.rows, a.rows - d.n_distinct AS repeats, d.corrections, a.late, a.bad
FROM allrows a JOIN dist d USING (arrival_day)
