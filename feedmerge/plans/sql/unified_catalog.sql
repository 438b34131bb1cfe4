-- Unified catalogue: per film and field the smallest non-NULL value of the best
-- priority, worldwide gross and exact half-away-from-zero ROI (DuckDB dialect).
WITH {feeds}, {resolve keyed catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
