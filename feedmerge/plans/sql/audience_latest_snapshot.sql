-- Each audience film's newest figures: latest snapshot, then latest arrival, then smallest value.
WITH a AS (
  SELECT *, trim(regexp_replace(lower(title), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS y
  FROM audience_ratings WHERE title IS NOT NULL AND year IS NOT NULL
)
SELECT norm_title, y AS year, max(snapshot_date) AS snapshot_date,
  arg_min(audience_average_score, (-(snapshot_date - DATE '1970-01-01'), -epoch_us(received_at), audience_average_score))
    FILTER (WHERE audience_average_score IS NOT NULL) AS audience_avg_score,
  arg_min(total_audience_ratings, (-(snapshot_date - DATE '1970-01-01'), -epoch_us(received_at), total_audience_ratings))
    FILTER (WHERE total_audience_ratings IS NOT NULL) AS total_audience_ratings,
  arg_min(domestic_box_office_gross, (-(snapshot_date - DATE '1970-01-01'), -epoch_us(received_at), domestic_box_office_gross))
    FILTER (WHERE domestic_box_office_gross IS NOT NULL) AS domestic_gross_usd
FROM a GROUP BY norm_title, y
