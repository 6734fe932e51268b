-- The different people of each month and of the twelve months up to it.
WITH helped AS (
    SELECT DISTINCT locality_id, grant_month, beneficiary_id FROM star
    WHERE granted_on IS NOT NULL AND beneficiary_id IS NOT NULL AND locality_id IS NOT NULL
)
SELECT m.locality_id, m.grant_month,
       count(*) FILTER (h.grant_month = m.grant_month) AS people_month,
       count(DISTINCT beneficiary_id) AS people_year,
       CAST(1000 * people_year AS DOUBLE) / max(population) FILTER (population > 0) AS per_1000
FROM (SELECT DISTINCT locality_id, grant_month FROM helped) m
JOIN helped h ON h.locality_id = m.locality_id
             AND date_diff('month', h.grant_month, m.grant_month) BETWEEN 0 AND 11
LEFT JOIN localities l ON l.locality_id = m.locality_id
GROUP BY 1, 2
