-- One 256-component unit term vector per FAQ chunk (MD5 bucket counts).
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
), ctoks AS (
  SELECT faq_id, pair_no, unnest(regexp_extract_all(question || ' ' || answer, '[\p{L}\p{N}]+')) AS tok FROM chunks
), cb AS (
  SELECT faq_id, pair_no, CAST(('0x' || substr(md5(lower(tok)), 1, 8)) AS BIGINT) % 256 AS dim, count(*) AS c
  FROM ctoks GROUP BY ALL
), cv AS (
  SELECT faq_id, pair_no, dim, c / sqrt(sum(c * c) OVER (PARTITION BY faq_id, pair_no)) AS w FROM cb
), dense AS (
  SELECT c.faq_id, c.pair_no, map_from_entries(list(struct_pack(k := cv.dim, v := cv.w)) FILTER (WHERE cv.dim IS NOT NULL)) AS m
  FROM chunks c LEFT JOIN cv USING (faq_id, pair_no) GROUP BY c.faq_id, c.pair_no
)
SELECT faq_id, pair_no,
       list_transform(range(0, 256), lambda d: CAST(coalesce(CASE WHEN m IS NULL THEN NULL ELSE m[d] END, 0.0) AS DOUBLE)) AS vector
FROM dense
