-- Mean critic score per delivery period and over the 21 days up to it.
WITH p AS (
  SELECT strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$', 1), '%Y-%m-%d')::DATE AS period,
         count(*) AS rows, sum(critic_score_percentage) AS s, count(critic_score_percentage) AS n
  FROM critic_scores GROUP BY 1
)
SELECT period, rows, s / NULLIF(n, 0) AS avg_score,
       sum(s) OVER w / NULLIF(sum(n) OVER w, 0) AS moving_avg_28d
FROM p WINDOW w AS (ORDER BY period RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
