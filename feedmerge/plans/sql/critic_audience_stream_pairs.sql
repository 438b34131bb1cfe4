-- Critic and audience rows of one film that arrived at most seven days apart.
WITH {feeds}
SELECT c.norm_title, c.year, c.received_at, a.received_at, c.critic_score_pct, a.audience_avg_score
FROM keyed c JOIN keyed a ON c.norm_title = a.norm_title AND c.year = a.year
WHERE c.priority = 0 AND a.priority = 1 AND c.critic_score_pct IS NOT NULL AND a.audience_avg_score IS NOT NULL
  AND abs(epoch_us(c.received_at) - epoch_us(a.received_at)) <= 7 * 86400000000
