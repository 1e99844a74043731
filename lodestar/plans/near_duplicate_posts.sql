-- All post pairs whose 5-token shingle sets have Jaccard >= 0.8.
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
