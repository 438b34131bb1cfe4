-- Total and distinct whole-row counts of each feed table.
WITH t AS (
  SELECT 'critic_scores' AS table_name, (SELECT count(*) FROM critic_scores) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM critic_scores)) AS distinct_rows
  UNION ALL SELECT 'audience_ratings', (SELECT count(*) FROM audience_ratings),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM audience_ratings))
  UNION ALL SELECT 'domestic_gross', (SELECT count(*) FROM domestic_gross),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM domestic_gross))
  UNION ALL SELECT 'international_gross', (SELECT count(*) FROM international_gross),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM international_gross))
  UNION ALL SELECT 'film_financials', (SELECT count(*) FROM film_financials),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM film_financials))
)
SELECT table_name, total_rows, distinct_rows, total_rows > distinct_rows AS has_duplicates FROM t
