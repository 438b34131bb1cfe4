-- Catalogue where, inside a feed, each field takes its newest non-NULL value
-- (latest received_at, ties to the smallest value); feeds still rank by priority.
WITH {feeds}, {newest keyed newest}, {resolve newest catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
