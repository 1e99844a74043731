-- Cited context per question, or a decline when there is no hit or the best score is below 0.3.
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
  ) WHERE rank <= 5
), per_q AS (
  SELECT h.question_id, max(h.score) FILTER (WHERE h.rank = 1) AS best_score,
         list(CAST(h.faq_id AS VARCHAR) || '#' || CAST(h.pair_no AS VARCHAR) ORDER BY h.rank) AS cites,
         string_agg('[' || CAST(h.faq_id AS VARCHAR) || '#' || CAST(h.pair_no AS VARCHAR) || '] ' || c.question || ' ' || c.answer,
                    chr(10) ORDER BY h.rank) AS ctx
  FROM hits h JOIN chunks c USING (faq_id, pair_no) GROUP BY h.question_id
)
SELECT q.question_id, p.best_score, p.best_score IS NULL OR p.best_score < 0.3 AS declined,
       CASE WHEN p.best_score IS NULL OR p.best_score < 0.3 THEN CAST([] AS VARCHAR[]) ELSE p.cites END AS citations,
       CASE WHEN p.best_score IS NULL OR p.best_score < 0.3 THEN NULL ELSE p.ctx END AS context
FROM faq_questions q LEFT JOIN per_q p USING (question_id)
