-- The topic sheet with day-first dates parsed; date_valid is false only for unparseable text.
SELECT row_index, category, topic,
       CASE WHEN regexp_full_match(updated_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(updated_date, '%d/%m/%Y') AS DATE) END AS updated_date,
       updated_date IS NULL OR (regexp_full_match(updated_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND try_strptime(updated_date, '%d/%m/%Y') IS NOT NULL) AS date_valid,
       blog_link
FROM topic_sheet
