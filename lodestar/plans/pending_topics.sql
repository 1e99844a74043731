-- Sheet rows with a topic and no link yet.
SELECT row_index, category, topic FROM topic_sheet
WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
