-- Posts whose MD5 bucket of the id (first 8 hex digits mod 100) is below 8.
SELECT post_id, bucket FROM (
  SELECT post_id, CAST(CAST(('0x' || substr(md5(CAST(post_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM draft_posts
) WHERE bucket < 8
