-- Catalogue films with the film ids listed for their title and year.
WITH {feeds}, films AS (
  SELECT DISTINCT norm_title, year FROM keyed WHERE norm_title IS NOT NULL AND year IS NOT NULL
), listed AS (
  SELECT DISTINCT trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title, year, film_id
  FROM film_listings WHERE film_id IS NOT NULL
), found AS (
  SELECT norm_title, year, coalesce(list(film_id ORDER BY film_id) FILTER (WHERE film_id IS NOT NULL), []) AS candidate_ids
  FROM films LEFT JOIN listed USING (norm_title, year) GROUP BY norm_title, year
)
SELECT norm_title, year, CASE WHEN len(candidate_ids) = 1 THEN candidate_ids[1] END AS film_id, candidate_ids FROM found
