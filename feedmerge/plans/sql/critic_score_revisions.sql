-- Critic films with two or more distinct scores: first and latest delivered value.
WITH c AS (
  SELECT trim(regexp_replace(lower(movie_title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         release_year AS year, critic_score_percentage AS v, epoch_us(received_at) AS t
  FROM critic_scores WHERE movie_title IS NOT NULL AND release_year IS NOT NULL AND critic_score_percentage IS NOT NULL
)
SELECT norm_title, year, count(DISTINCT v) AS versions, arg_min(v, (t, v)) AS first_score, arg_max(v, (t, v)) AS latest_score
FROM c GROUP BY norm_title, year HAVING count(DISTINCT v) >= 2
