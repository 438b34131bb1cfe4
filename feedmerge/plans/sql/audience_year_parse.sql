-- Each distinct audience year text and the integer year read from it.
SELECT year AS year_text,
       TRY_CAST(NULLIF(regexp_extract(year, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1), '') AS INTEGER) AS year,
       count(*) AS row_count
FROM audience_ratings GROUP BY year
