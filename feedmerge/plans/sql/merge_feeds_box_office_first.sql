-- Catalogue with the feed order reversed: box office 0, audience 1, critic 2.
WITH {feeds}, reversed AS (SELECT * REPLACE (2 - priority AS priority) FROM keyed), {resolve reversed catalog}
SELECT * EXCLUDE (norm_title) FROM catalog ORDER BY year NULLS FIRST, title NULLS FIRST
