-- Share of worldwide gross earned abroad per year, over films with positive gross.
WITH {feeds}, {resolve keyed catalog}
SELECT year, count(*) AS films,
       sum(international_gross_usd)::DOUBLE / sum(worldwide_gross_usd)::DOUBLE AS international_share
FROM catalog WHERE year IS NOT NULL AND worldwide_gross_usd > 0 GROUP BY year
