-- Per release year: films, worldwide gross total and median, mean scores, profitable share.
WITH {feeds}, {resolve keyed catalog}
SELECT year, count(*) AS films, sum(worldwide_gross_usd)::BIGINT AS gross_total,
       quantile_cont(worldwide_gross_usd, 0.5) AS gross_median,
       avg(critic_score_pct) AS avg_critic_score, avg(audience_avg_score) AS avg_audience_score,
       count(*) FILTER (WHERE roi > 0) / NULLIF(count(roi), 0) AS profitable_share
FROM catalog WHERE year IS NOT NULL GROUP BY year
