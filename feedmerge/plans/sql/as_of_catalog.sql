-- Catalogue over the feed rows received by 2025-06-30 23:59:59.999999 UTC.
WITH {feeds}, received AS (SELECT * FROM keyed WHERE received_at <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'),
{resolve received catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
