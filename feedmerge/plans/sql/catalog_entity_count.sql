-- Number of films in the catalogue.
WITH {feeds}, {resolve keyed catalog}
SELECT count(*) AS entity_count FROM catalog
