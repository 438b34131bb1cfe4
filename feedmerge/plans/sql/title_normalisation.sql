-- Every raw title spelling with its matching form and number of rows.
WITH raw AS (
  SELECT movie_title AS raw_title FROM critic_scores
  UNION ALL SELECT title FROM audience_ratings
  UNION ALL SELECT film_name FROM domestic_gross
  UNION ALL SELECT film_name FROM international_gross
  UNION ALL SELECT film_name FROM film_financials
)
SELECT raw_title, trim(regexp_replace(lower(raw_title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
       count(*) AS row_count
FROM raw WHERE raw_title IS NOT NULL GROUP BY raw_title
