-- Share of each post's sentences (3+ tokens) with at least half their trigrams in the source notes.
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
