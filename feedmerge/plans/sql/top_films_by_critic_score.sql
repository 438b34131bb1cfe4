-- The ten best films by critic score (ties by title then year, NULLs first).
WITH {feeds}, {resolve keyed catalog}
SELECT row_number() OVER (ORDER BY critic_score_pct DESC, title ASC NULLS FIRST, year ASC NULLS FIRST)::INTEGER AS rank,
       title, year, critic_score_pct
FROM catalog WHERE critic_score_pct IS NOT NULL
ORDER BY critic_score_pct DESC, title ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 10
