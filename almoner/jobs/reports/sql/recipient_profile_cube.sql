-- The cube over the three bands.
WITH banded AS (
    SELECT beneficiary_id, amount,
           CASE WHEN vulnerability < 0 THEN 'unknown' WHEN vulnerability <= 0.33 THEN 'low'
                WHEN vulnerability <= 0.66 THEN 'medium' WHEN vulnerability <= 1 THEN 'high'
                ELSE 'unknown' END AS v,
           grant_year - year(birth_date) AS years,
           CASE WHEN years < 0 THEN 'unknown' WHEN years < 30 THEN 'young' WHEN years < 60 THEN 'adult'
                WHEN years <= 110 THEN 'senior' ELSE 'unknown' END AS a,
           CASE WHEN sex IN ('F', 'M', 'X') THEN sex ELSE 'unknown' END AS s
    FROM star
)
SELECT coalesce(v, 'all') AS vulnerability_band, coalesce(a, 'all') AS age_band,
       coalesce(s, 'all') AS sex, count(*) AS grants, count(DISTINCT beneficiary_id) AS people,
       coalesce(sum(amount), 0) AS total_amount
FROM banded GROUP BY CUBE (v, a, s) HAVING count(*) > 0
