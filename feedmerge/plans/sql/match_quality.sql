-- Precision and recall of matching listings by title and year, for every two feeds.
WITH listed AS (
  SELECT feed, film_id, year,
         trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title
  FROM film_listings WHERE feed IS NOT NULL AND film_id IS NOT NULL
), feeds AS (
  SELECT DISTINCT feed FROM listed
), same AS (
  SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS n
  FROM listed a JOIN listed b ON a.film_id = b.film_id AND a.feed < b.feed GROUP BY ALL
), matched AS (
  SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS n, count(*) FILTER (WHERE a.film_id = b.film_id) AS correct
  FROM listed a JOIN listed b ON a.norm_title = b.norm_title AND a.year = b.year AND a.feed < b.feed GROUP BY ALL
)
SELECT a.feed AS feed_a, b.feed AS feed_b, coalesce(same.n, 0) AS same_film_pairs, coalesce(matched.n, 0) AS matched_pairs,
       coalesce(matched.correct, 0) AS correct_pairs,
       matched.correct::DOUBLE / nullif(matched.n, 0) AS precision,
       coalesce(matched.correct, 0)::DOUBLE / nullif(same.n, 0) AS recall
FROM feeds a JOIN feeds b ON a.feed < b.feed
LEFT JOIN same ON same.feed_a = a.feed AND same.feed_b = b.feed
LEFT JOIN matched ON matched.feed_a = a.feed AND matched.feed_b = b.feed
