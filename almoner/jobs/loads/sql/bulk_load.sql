-- Every fact with its year.
SELECT *, CAST(year(granted_on) AS INTEGER) AS grant_year FROM mart_aid
