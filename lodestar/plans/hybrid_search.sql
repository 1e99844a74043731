-- Five chunks per question fusing BM25 and vector rankings (top 20 each) by reciprocal rank.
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
), qtoks AS (
  SELECT question_id, unnest(regexp_extract_all(question, '[\p{L}\p{N}]+')) AS tok FROM faq_questions
), qb AS (
  SELECT question_id, CAST(('0x' || substr(md5(lower(tok)), 1, 8)) AS BIGINT) % 256 AS dim, count(*) AS c
  FROM qtoks GROUP BY ALL
), qv AS (
  SELECT question_id, dim, c / sqrt(sum(c * c) OVER (PARTITION BY question_id)) AS w FROM qb
), scores AS (
  SELECT question_id, faq_id, pair_no, sum(qv.w * cv.w) AS score FROM qv JOIN cv USING (dim) GROUP BY ALL
), hits AS (
  SELECT * FROM (
    SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, faq_id, pair_no) AS INTEGER) AS rank,
           faq_id, pair_no, score
    FROM scores WHERE score > 1e-12
  ) WHERE rank <= 20
), ctk AS (
  SELECT faq_id, pair_no, lower(unnest(regexp_extract_all(question || ' ' || answer, '[\p{L}\p{N}]+'))) AS term FROM chunks
), lens AS (
  SELECT c.faq_id, c.pair_no, CAST(len(regexp_extract_all(c.question || ' ' || c.answer, '[\p{L}\p{N}]+')) AS DOUBLE) AS len
  FROM chunks c
), stats AS (SELECT count(*) AS nc, avg(len) AS avglen FROM lens
), tf AS (SELECT faq_id, pair_no, term, count(*) AS f FROM ctk GROUP BY ALL
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term
), qt AS (
  SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{N}]+'))) AS term FROM faq_questions
), bm AS (
  SELECT qt.question_id, tf.faq_id, tf.pair_no,
         sum(ln(1 + (stats.nc - df.df + 0.5) / (df.df + 0.5)) * tf.f * 2.2
             / (tf.f + 1.2 * (0.25 + 0.75 * lens.len / stats.avglen))) AS score
  FROM qt JOIN tf USING (term) JOIN df USING (term) JOIN lens USING (faq_id, pair_no), stats
  GROUP BY ALL
), bm_ranked AS (
  SELECT * FROM (
    SELECT question_id, faq_id, pair_no,
           row_number() OVER (PARTITION BY question_id ORDER BY round(score, 12) DESC, faq_id, pair_no) AS rank
    FROM bm WHERE score > 0
  ) WHERE rank <= 20
), fused AS (
  SELECT question_id, faq_id, pair_no, sum(1.0 / (60 + rank)) AS fused
  FROM (SELECT question_id, faq_id, pair_no, rank FROM bm_ranked
        UNION ALL SELECT question_id, faq_id, pair_no, rank FROM hits)
  GROUP BY ALL
)
SELECT question_id, rank, faq_id, pair_no, fused FROM (
  SELECT question_id, CAST(row_number() OVER (PARTITION BY question_id ORDER BY round(fused, 12) DESC, faq_id, pair_no) AS INTEGER) AS rank,
         faq_id, pair_no, fused
  FROM fused
) WHERE rank <= 5
