-- Type-2 versions of each film's reported domestic gross.
WITH s AS (
  SELECT trim(regexp_replace(lower(film_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         year_of_release AS year, report_month, max(box_office_gross_usd) AS gross
  FROM domestic_gross GROUP BY ALL HAVING max(box_office_gross_usd) IS NOT NULL
), m AS (
  SELECT *, lag(gross) OVER (PARTITION BY norm_title, year ORDER BY report_month) AS prev FROM s
), v AS (
  SELECT norm_title, year, report_month AS valid_from, gross FROM m WHERE prev IS NULL OR prev <> gross
)
SELECT norm_title, year, valid_from, lead(valid_from) OVER w AS valid_to, gross,
       lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY norm_title, year ORDER BY valid_from)
