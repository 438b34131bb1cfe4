-- Films where the audience feed and the domestic part disagree on domestic gross.
WITH {feeds}, per AS (
  SELECT norm_title, year,
    min(domestic_gross_usd) FILTER (WHERE priority = 1) AS audience_value,
    min(domestic_gross_usd) FILTER (WHERE priority = 2) AS box_office_value
  FROM keyed GROUP BY norm_title, year
)
SELECT norm_title, year, audience_value, box_office_value, audience_value - box_office_value AS difference,
       CASE WHEN box_office_value <> 0 THEN (audience_value - box_office_value)::DOUBLE / box_office_value END
         AS rel_difference
FROM per WHERE audience_value <> box_office_value
