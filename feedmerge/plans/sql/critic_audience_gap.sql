-- The 100 films with the largest |audience * 10 - critic| gap.
WITH {feeds}, {resolve keyed catalog}, gaps AS (
  SELECT title, year, critic_score_pct, audience_avg_score, audience_avg_score * 10 - critic_score_pct AS gap
  FROM catalog WHERE critic_score_pct IS NOT NULL AND audience_avg_score IS NOT NULL
)
SELECT row_number() OVER (ORDER BY abs(gap) DESC, title ASC NULLS FIRST, year ASC NULLS FIRST)::INTEGER AS rank,
       title, year, critic_score_pct, audience_avg_score, gap
FROM gaps ORDER BY abs(gap) DESC, title ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 100
