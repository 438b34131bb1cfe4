-- Domestic gross per film and report month, with the change from the previous month reported.
WITH s AS (
  SELECT trim(regexp_replace(lower(film_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         year_of_release AS year, report_month, max(box_office_gross_usd) AS gross
  FROM domestic_gross GROUP BY ALL
)
SELECT norm_title, year, report_month, gross, lag(gross) OVER w AS prev_gross, gross - lag(gross) OVER w AS increment
FROM s WINDOW w AS (PARTITION BY norm_title, year ORDER BY report_month)
