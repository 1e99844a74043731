-- With the default generator and publisher every pending row completes with a SHA-256 link.
WITH pending AS (
  SELECT row_index, category, topic FROM topic_sheet
  WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
)
SELECT row_index, 'completed' AS status, CAST(NULL AS VARCHAR) AS error,
       'https://docs.example.org/d/' || sha256(CAST(row_index AS VARCHAR) || '|' || topic) || '/edit' AS doc_url
FROM pending
