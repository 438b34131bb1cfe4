-- Films whose production budget was restated: first and latest delivered value.
WITH c AS (
  SELECT trim(regexp_replace(lower(film_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         year_of_release AS year, production_budget_usd AS v, epoch_us(received_at) AS t
  FROM film_financials WHERE production_budget_usd IS NOT NULL
)
SELECT norm_title, year, arg_min(v, (t, v)) AS first_budget, arg_max(v, (t, v)) AS latest_budget,
       arg_max(v, (t, v)) - arg_min(v, (t, v)) AS change
FROM c GROUP BY norm_title, year HAVING count(DISTINCT v) >= 2
