-- Films as known 60 days after their first delivery, beside their final worldwide gross.
WITH {feeds}, opened AS (
  SELECT norm_title, year, min(received_at) + INTERVAL 1440 HOUR AS cutoff_at
  FROM keyed WHERE norm_title IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), early AS (
  SELECT keyed.* FROM keyed JOIN opened USING (norm_title, year) WHERE received_at <= cutoff_at
), {newest early early_newest}, {resolve early_newest known}, {newest keyed all_newest}, {resolve all_newest final}
SELECT known.* EXCLUDE (norm_title), cutoff_at, final.worldwide_gross_usd AS final_worldwide_gross_usd
FROM known JOIN opened USING (norm_title, year) JOIN final USING (norm_title, year)
