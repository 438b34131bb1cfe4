-- Rows without a usable title or year, per feed table.
WITH norm AS (
  SELECT 'critic_scores' AS table_name, movie_title AS t, release_year::VARCHAR AS y, FALSE AS text_year, TRUE AS filtered
  FROM critic_scores
  UNION ALL SELECT 'audience_ratings', title, year, TRUE, TRUE FROM audience_ratings
  UNION ALL SELECT 'domestic_gross', film_name, year_of_release::VARCHAR, FALSE, FALSE FROM domestic_gross
  UNION ALL SELECT 'international_gross', film_name, year_of_release::VARCHAR, FALSE, FALSE FROM international_gross
  UNION ALL SELECT 'film_financials', film_name, year_of_release::VARCHAR, FALSE, FALSE FROM film_financials
)
SELECT table_name,
  count(*) FILTER (WHERE t IS NULL) AS null_title,
  count(*) FILTER (WHERE t IS NOT NULL AND trim(regexp_replace(t, '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') = '') AS blank_title,
  count(*) FILTER (WHERE y IS NULL) AS null_year,
  count(*) FILTER (WHERE text_year AND y IS NOT NULL AND
    TRY_CAST(NULLIF(regexp_extract(y, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) IS NULL) AS unparsable_year,
  count(*) FILTER (WHERE filtered AND (t IS NULL OR y IS NULL)) AS dropped
FROM norm GROUP BY table_name
