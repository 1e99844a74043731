-- Agreement and Cohen's kappa between the automatic judge (least score >= 3) and the human verdict.
WITH r AS (
  SELECT least(rubric.relevance, rubric.structure, rubric.grounding, rubric.readability) >= 3 AS a,
         lower(trim(human_verdict)) = 'pass' AS h
  FROM draft_posts
  WHERE least(rubric.relevance, rubric.structure, rubric.grounding, rubric.readability) IS NOT NULL
    AND human_verdict IS NOT NULL
), c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE a AND h) AS both_pass, count(*) FILTER (WHERE NOT a AND NOT h) AS both_fail,
         count(*) FILTER (WHERE a AND NOT h) AS auto_only, count(*) FILTER (WHERE NOT a AND h) AS human_only FROM r
), k AS (
  SELECT *, (both_pass + both_fail) / n AS agree,
         ((both_pass + auto_only) / n) * ((both_pass + human_only) / n)
         + (1 - (both_pass + auto_only) / n) * (1 - (both_pass + human_only) / n) AS expected
  FROM c
)
SELECT n, both_pass, both_fail, auto_only, human_only,
       CASE WHEN n > 0 THEN agree END AS agreement,
       CASE WHEN n > 0 AND expected <> 1 THEN (agree - expected) / (1 - expected) END AS kappa
FROM k
