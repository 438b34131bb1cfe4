-- Films spelled in more than one way, with every distinct raw spelling sorted.
WITH {feeds}
SELECT norm_title, year, count(DISTINCT title)::INTEGER AS spelling_count,
       list(DISTINCT title ORDER BY title) AS spellings
FROM keyed WHERE norm_title IS NOT NULL
GROUP BY norm_title, year HAVING count(DISTINCT title) >= 2
