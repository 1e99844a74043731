-- Least non-null rubric score per post and whether it is below 3.
SELECT post_id, CAST(least(rubric.relevance, rubric.structure, rubric.grounding, rubric.readability) AS INTEGER) AS min_score,
       least(rubric.relevance, rubric.structure, rubric.grounding, rubric.readability) < 3 AS flagged
FROM draft_posts
