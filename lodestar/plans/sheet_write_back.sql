-- The sheet with links and the run date written on rows that got a document.
WITH pending AS (
  SELECT row_index, category, topic FROM topic_sheet
  WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
)
SELECT s.row_index, s.category, s.topic,
       CASE WHEN p.row_index IS NOT NULL THEN '05/07/2025' ELSE s.updated_date END AS updated_date,
       CASE WHEN p.row_index IS NOT NULL
            THEN 'https://docs.example.org/d/' || sha256(CAST(s.row_index AS VARCHAR) || '|' || s.topic) || '/edit'
            ELSE s.blog_link END AS blog_link
FROM topic_sheet s LEFT JOIN pending p USING (row_index)
