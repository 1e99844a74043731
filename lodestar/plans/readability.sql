-- Flesch reading ease per post.
WITH w AS (
  SELECT post_id, regexp_extract_all(body, '\p{L}+') AS ws,
         greatest(1, len(regexp_extract_all(body, '[.!?]+'))) AS sentences
  FROM draft_posts
), c AS (
  SELECT post_id, CAST(len(ws) AS INTEGER) AS words, CAST(sentences AS INTEGER) AS sentences,
         CAST(coalesce(list_sum(list_transform(ws, lambda x: greatest(1, len(regexp_extract_all(x, '[aeiouyAEIOUY]+'))))), 0) AS INTEGER) AS syllables
  FROM w
)
SELECT post_id, words, sentences, syllables,
       CASE WHEN words > 0 THEN 206.835 - 1.015 * words / sentences - 84.6 * syllables / words END AS flesch
FROM c
