-- Word count (runs of non-whitespace), 500-900 band, and a Markdown heading line.
WITH w AS (
  SELECT post_id, body, CAST(len(regexp_extract_all(body, '[^\s\p{Z}\x0b\x{85}]+')) AS INTEGER) AS word_count
  FROM draft_posts
)
SELECT post_id, word_count, word_count BETWEEN 500 AND 900 AS in_band,
       regexp_matches(body, '(?m)^#{1,6} ') AS has_heading
FROM w
