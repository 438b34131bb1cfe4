-- Audience ratings per film and snapshot, with the previous snapshot's value.
WITH a AS (
  SELECT trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
         snapshot_date, total_audience_ratings
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
), s AS (
  SELECT norm_title, year, snapshot_date, max(total_audience_ratings) AS ratings FROM a GROUP BY ALL
)
SELECT norm_title, year, snapshot_date, ratings,
       lag(ratings) OVER w AS prev_ratings, ratings - lag(ratings) OVER w AS growth
FROM s WINDOW w AS (PARTITION BY norm_title, year ORDER BY snapshot_date)
