-- Per snapshot: kept rows (arrived within 30 days of 00:00 UTC of the snapshot date),
-- distinct films among them, their mean score and the dropped late rows.
WITH r AS (
  SELECT *, received_at > snapshot_date::TIMESTAMPTZ + INTERVAL 30 DAY AS is_late FROM audience_ratings
), films AS (
  SELECT snapshot_date, count(*) AS films FROM (
    SELECT DISTINCT snapshot_date, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS n,
           TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS y
    FROM r WHERE NOT is_late AND title IS NOT NULL AND year IS NOT NULL) GROUP BY snapshot_date
)
SELECT r.snapshot_date, count(*) FILTER (WHERE NOT is_late) AS rows, coalesce(any_value(f.films), 0) AS films,
       avg(audience_average_score) FILTER (WHERE NOT is_late) AS avg_score,
       count(*) FILTER (WHERE is_late) AS late_rows
FROM r LEFT JOIN films f ON f.snapshot_date = r.snapshot_date
GROUP BY r.snapshot_date HAVING count(*) FILTER (WHERE NOT is_late) > 0
