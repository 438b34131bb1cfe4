-- Rows arriving per feed table and UTC day.
WITH a AS (
  SELECT 'critic_scores' AS table_name, received_at FROM critic_scores
  UNION ALL SELECT 'audience_ratings', received_at FROM audience_ratings
  UNION ALL SELECT 'domestic_gross', received_at FROM domestic_gross
  UNION ALL SELECT 'international_gross', received_at FROM international_gross
  UNION ALL SELECT 'film_financials', received_at FROM film_financials
)
SELECT table_name, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows FROM a GROUP BY ALL
