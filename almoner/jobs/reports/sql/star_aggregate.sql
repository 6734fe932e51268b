-- The roll-up over year, department and locality.
SELECT CAST(3 - bit_count(grouping(grant_year, department, locality_id)) AS INTEGER) AS depth,
       grant_year, department, locality_id, count(*) AS grants,
       count(DISTINCT beneficiary_id) AS people, coalesce(sum(amount), 0) AS total_amount,
       avg(vulnerability) AS mean_vulnerability
FROM star GROUP BY ROLLUP (grant_year, department, locality_id) HAVING count(*) > 0
