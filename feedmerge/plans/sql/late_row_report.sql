-- Rows, late rows (lag over 60 days) and largest lag per feed table and period month.
WITH p AS (
  SELECT 'critic_scores' AS table_name,
         strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$', 1), '%Y-%m-%d')::DATE AS period, received_at
  FROM critic_scores
  UNION ALL SELECT 'audience_ratings', snapshot_date, received_at FROM audience_ratings
  UNION ALL SELECT 'domestic_gross', report_month, received_at FROM domestic_gross
  UNION ALL SELECT 'international_gross', report_month, received_at FROM international_gross
), l AS (
  SELECT table_name, period, date_diff('day', period, (received_at AT TIME ZONE 'UTC')::DATE) AS lag_days FROM p
)
SELECT table_name, date_trunc('month', period)::DATE AS period_month, count(*) AS rows,
       count(*) FILTER (WHERE lag_days > 60) AS late_rows, max(lag_days)::INTEGER AS max_lag_days
FROM l GROUP BY ALL
