-- Domestic gross reports with the critic score last received before or with them.
WITH scores AS (
  SELECT trim(regexp_replace(lower(movie_title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         release_year AS year, received_at, min(critic_score_percentage) AS score
  FROM critic_scores WHERE critic_score_percentage IS NOT NULL GROUP BY ALL
), reports AS (
  SELECT trim(regexp_replace(lower(film_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         year_of_release AS year, report_month, received_at, box_office_gross_usd
  FROM domestic_gross
)
SELECT r.norm_title, r.year, r.report_month, r.received_at, r.box_office_gross_usd, s.score, s.received_at
FROM reports r ASOF LEFT JOIN scores s
  ON r.norm_title = s.norm_title AND r.year = s.year AND r.received_at >= s.received_at
