-- Posts flagged by any automatic check, with the sorted distinct reasons.
WITH dupes AS (
WITH t AS (
  SELECT post_id, list_transform(regexp_extract_all(body, '[^\s\p{Z}\x0b\x{85}]+'), lambda x: lower(x)) AS toks
  FROM draft_posts
), i AS (
  SELECT post_id, toks, unnest(range(1, len(toks) - 3)) AS i FROM t WHERE len(toks) >= 5
), sh AS (
  SELECT DISTINCT post_id, array_to_string(toks[i:i + 4], ' ') AS s FROM i
), sizes AS (SELECT post_id, count(*) AS n FROM sh GROUP BY post_id
), shared AS (
  SELECT a.post_id AS post_a, b.post_id AS post_b, count(*) AS k
  FROM sh a JOIN sh b ON a.s = b.s AND a.post_id < b.post_id GROUP BY ALL
)
SELECT post_a, post_b, k / (na.n + nb.n - k) AS jaccard
FROM shared JOIN sizes na ON na.post_id = post_a JOIN sizes nb ON nb.post_id = post_b
WHERE k / (na.n + nb.n - k) >= 0.8
),
grounded AS (
WITH p AS (SELECT post_id, coalesce(body, '') AS body, source_notes FROM draft_posts WHERE source_notes IS NOT NULL
), s AS (
  SELECT post_id, unnest(string_split_regex(body, '[.!?\r\n]')) AS sent,
         generate_subscripts(string_split_regex(body, '[.!?\r\n]'), 1) AS sno
  FROM p
), st AS (
  SELECT post_id, sno, list_transform(regexp_extract_all(sent, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS toks FROM s
), sg AS (
  SELECT post_id, sno, list_distinct(list_transform(range(1, len(toks) - 1), lambda i: array_to_string(toks[i:i + 2], ' '))) AS g
  FROM st WHERE len(toks) >= 3
), src AS (
  SELECT post_id, list_distinct(list_transform(range(1, len(toks) - 1), lambda i: array_to_string(toks[i:i + 2], ' '))) AS g
  FROM (SELECT post_id, list_transform(regexp_extract_all(source_notes, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS toks FROM p)
), per AS (
  SELECT sg.post_id, count(*) AS n, count(*) FILTER (WHERE 2 * len(list_intersect(sg.g, coalesce(src.g, []))) >= len(sg.g)) AS k
  FROM sg LEFT JOIN src USING (post_id) GROUP BY sg.post_id
)
SELECT p.post_id, CAST(coalesce(per.n, 0) AS INTEGER) AS n_sentences, CAST(coalesce(per.k, 0) AS INTEGER) AS n_supported,
       CASE WHEN per.n > 0 THEN per.k / per.n END AS groundedness
FROM p LEFT JOIN per USING (post_id)
),
coverage AS (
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
),
rubric AS (
  SELECT post_id, least(rubric.relevance, rubric.structure, rubric.grounding, rubric.readability) < 3 AS flagged FROM draft_posts
),
structure AS (
  SELECT post_id, len(regexp_extract_all(body, '[^\s\p{Z}\x0b\x{85}]+')) BETWEEN 500 AND 900 AS in_band,
         coalesce(regexp_matches(body, '(?m)^#{1,6} '), false) AS has_heading
  FROM draft_posts
),
reasons AS (
  SELECT post_id, 'rubric' AS reason FROM rubric WHERE flagged
  UNION ALL SELECT post_id, 'length' FROM structure WHERE NOT in_band
  UNION ALL SELECT post_id, 'no_heading' FROM structure WHERE NOT has_heading
  UNION ALL SELECT post_a, 'duplicate' FROM dupes
  UNION ALL SELECT post_b, 'duplicate' FROM dupes
  UNION ALL SELECT post_id, 'ungrounded' FROM grounded WHERE groundedness < 0.5
  UNION ALL SELECT post_id, 'off_topic' FROM coverage WHERE coverage < 0.5
)
SELECT post_id, list_sort(list_distinct(list(reason))) AS reasons FROM reasons GROUP BY post_id
