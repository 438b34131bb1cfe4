-- Audience films with more than 15 days between consecutive snapshots.
WITH a AS (
  SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         snapshot_date
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
), s AS (
  SELECT *, snapshot_date - lag(snapshot_date) OVER (PARTITION BY norm_title, year ORDER BY snapshot_date) AS step FROM a
)
SELECT norm_title, year, count(*) AS snapshots, count(*) FILTER (WHERE step > 15) AS gaps,
       max(step)::INTEGER AS largest_gap_days
FROM s GROUP BY norm_title, year HAVING count(*) FILTER (WHERE step > 15) > 0
