-- The catalogue row of the film spelled '  QUELLMARSH   lanterns ' from 2019.
WITH {feeds}, {resolve keyed catalog}
SELECT * EXCLUDE (norm_title) FROM catalog
WHERE norm_title = trim(regexp_replace(lower('  QUELLMARSH   lanterns '), '[ \t\n\r\x0B\f]+', ' ', 'g'), ' ')
  AND year = 2019
