-- Films whose runs overlap, counted and ranked pair by pair.
WITH films AS (
  SELECT trim(regexp_replace(lower(film_name), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ') AS norm_title,
         year_of_release AS year, min(report_month) AS first_month, max(report_month) AS last_month,
         max(box_office_gross_usd) AS gross
  FROM domestic_gross WHERE film_name IS NOT NULL AND year_of_release IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT a.norm_title, a.year, count(b.year) AS rivals,
         min({'g': -b.gross::HUGEINT, 't': encode(b.norm_title), 'y': b.year, 'title': b.norm_title}) FILTER (b.gross IS NOT NULL) AS top
  FROM films a LEFT JOIN films b ON a.first_month <= b.last_month AND b.first_month <= a.last_month
                                AND (a.norm_title, a.year) <> (b.norm_title, b.year)
  GROUP BY ALL
)
SELECT f.norm_title, f.year, first_month, last_month, rivals, top.title, top.y, (-top.g)::BIGINT
FROM films f JOIN pairs p ON f.norm_title = p.norm_title AND f.year = p.year
