-- With the default generator and publisher every pending row completes.
SELECT count(*) AS pending, count(*) AS completed, CAST(0 AS BIGINT) AS failed, CAST(0 AS BIGINT) AS skipped
FROM topic_sheet
WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
