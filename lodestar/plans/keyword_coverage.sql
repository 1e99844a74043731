-- Share of a post's topic keywords (distinct tokens of 4+ characters) found in its body.
WITH j AS (
  SELECT p.post_id,
         CASE WHEN s.topic IS NULL THEN []
              ELSE list_distinct(list_filter(list_transform(regexp_extract_all(s.topic, '[\p{L}\p{N}]+'), lambda t: lower(t)),
                                             lambda t: length(t) >= 4)) END AS kw,
         list_distinct(list_transform(regexp_extract_all(p.body, '[\p{L}\p{N}]+'), lambda t: lower(t))) AS toks
  FROM draft_posts p LEFT JOIN topic_sheet s USING (row_index)
)
SELECT post_id, CAST(len(kw) AS INTEGER) AS n_keywords,
       CASE WHEN len(kw) > 0 THEN CAST(len(list_intersect(kw, toks)) AS INTEGER) END AS n_found,
       CASE WHEN len(kw) > 0 THEN len(list_intersect(kw, toks)) / len(kw) END AS coverage
FROM j
