-- The accepted records per locality and year.
SELECT locality_id, CAST(year(granted_on) AS INTEGER) AS grant_year, locality, count(*) AS grants,
       count(DISTINCT beneficiary_id) AS people, sum(money) AS total_amount,
       avg(vulnerability) AS mean_vulnerability
FROM accepted_records GROUP BY ALL
