-- Every film with its printable key and per-feed row counts.
WITH {feeds}
SELECT norm_title, year, concat_ws('__', norm_title, CAST(year AS VARCHAR)) AS entity_key,
       count(*) FILTER (WHERE priority = 0) AS critic_rows,
       count(*) FILTER (WHERE priority = 1) AS audience_rows,
       count(*) FILTER (WHERE priority = 2) AS box_office_rows
FROM keyed GROUP BY norm_title, year
