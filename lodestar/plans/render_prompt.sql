-- The writing instruction for each pending row.
SELECT row_index,
       'Write a ~700-word blog post. Category: ' || coalesce(category, '') || '. Topic: ' || topic
       || '. Include a title, intro, 3-4 sections, conclusion.' AS prompt
FROM topic_sheet
WHERE topic IS NOT NULL AND topic <> '' AND (blog_link IS NULL OR blog_link = '')
