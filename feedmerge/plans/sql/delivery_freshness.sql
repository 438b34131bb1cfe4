-- Latest delivery, rows on its UTC day, latest period and cadence per feed table.
WITH p AS (
  SELECT 'critic_scores' AS table_name, 'critic' AS feed,
         strptime(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$', 1), '%Y-%m-%d')::DATE AS period, received_at
  FROM critic_scores
  UNION ALL SELECT 'audience_ratings', 'audience', snapshot_date, received_at FROM audience_ratings
  UNION ALL SELECT 'domestic_gross', 'domestic', report_month, received_at FROM domestic_gross
  UNION ALL SELECT 'international_gross', 'international', report_month, received_at FROM international_gross
  UNION ALL SELECT 'film_financials', 'financials', NULL::DATE, received_at FROM film_financials
), m AS (
  SELECT table_name, feed, max(received_at) AS last_received_at, max(period) AS last_period FROM p GROUP BY ALL
)
SELECT m.table_name, m.last_received_at,
       (SELECT count(*) FROM p WHERE p.table_name = m.table_name
          AND (p.received_at AT TIME ZONE 'UTC')::DATE = (m.last_received_at AT TIME ZONE 'UTC')::DATE) AS last_day_rows,
       m.last_period, r.cadence_days
FROM m LEFT JOIN feed_registry r ON r.feed = m.feed
