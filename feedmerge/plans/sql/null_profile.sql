-- NULL counts per column of every feed table.
WITH c AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM critic_scores) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), a AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM audience_ratings) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), d AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM domestic_gross) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), i AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM international_gross) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), f AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM film_financials) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
), all_rows AS (
  SELECT 'critic_scores' AS table_name, column_name, (SELECT count(*) FROM critic_scores) AS total_rows, null_rows FROM c
  UNION ALL SELECT 'audience_ratings', column_name, (SELECT count(*) FROM audience_ratings), null_rows FROM a
  UNION ALL SELECT 'domestic_gross', column_name, (SELECT count(*) FROM domestic_gross), null_rows FROM d
  UNION ALL SELECT 'international_gross', column_name, (SELECT count(*) FROM international_gross), null_rows FROM i
  UNION ALL SELECT 'film_financials', column_name, (SELECT count(*) FROM film_financials), null_rows FROM f
)
SELECT table_name, column_name, total_rows, null_rows, null_rows / total_rows AS null_share FROM all_rows
