-- One chunk per question-answer pair of each FAQ document.
WITH d AS (
  SELECT faq_id, replace(regexp_replace(coalesce(body, ''), '<[^>]*>', '', 'g'), '**', '') AS b FROM faq_entries
), l AS (
  SELECT faq_id, unnest(string_split_regex(b, '\r?\n')) AS line, generate_subscripts(string_split_regex(b, '\r?\n'), 1) AS line_no
  FROM d
), m AS (
  SELECT *, trim(line) AS t, starts_with(trim(line), 'Q:') OR starts_with(trim(line), '### ') AS st FROM l
), n AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY faq_id ORDER BY line_no) AS pair_no FROM m
), g AS (
  SELECT faq_id, pair_no,
         max(CASE WHEN st THEN (CASE WHEN starts_with(t, 'Q:') THEN t[3:] ELSE t[5:] END) END) AS q,
         coalesce(string_agg(CASE WHEN NOT st THEN line END, chr(10) ORDER BY line_no), '') AS a
  FROM n WHERE pair_no > 0 GROUP BY faq_id, pair_no
), chunks AS (
  SELECT faq_id, CAST(pair_no AS INTEGER) AS pair_no,
         trim(regexp_replace(q, '[\s\p{Z}\x0b\x{85}]+', ' ', 'g')) AS question,
         trim(regexp_replace(trim(regexp_replace(a, '[\s\p{Z}\x0b\x{85}]+', ' ', 'g')), '^A:', '')) AS answer
  FROM g
)
SELECT faq_id, pair_no, question, answer, question || ' ' || answer AS text FROM chunks
