-- One row per distinct audience row over all seven columns.
SELECT DISTINCT * FROM audience_ratings
