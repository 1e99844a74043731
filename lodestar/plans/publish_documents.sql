-- One document per completed row: its link, the topic as title and the placeholder draft as body.
WITH pending AS (
  SELECT row_index, category, topic FROM topic_sheet
  WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
)
SELECT 'https://docs.example.org/d/' || sha256(CAST(row_index AS VARCHAR) || '|' || topic) || '/edit' AS doc_url,
       row_index, topic AS title,
       '# ' || topic || chr(10) || chr(10) || '[' || coalesce(category, '') || '] Full ~700 word blog body here...' AS body
FROM pending
