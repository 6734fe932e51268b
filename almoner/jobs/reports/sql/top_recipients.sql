-- The ten largest recipients of each department and year.
SELECT department, grant_year,
       CAST(row_number() OVER (PARTITION BY department, grant_year
                               ORDER BY sum(amount) DESC, beneficiary_id) AS INTEGER) AS rank_no,
       beneficiary_id, count(*) AS grants, sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / sum(sum(amount)) OVER (PARTITION BY department, grant_year)
           AS amount_share
FROM star
WHERE granted_on IS NOT NULL AND amount > 0 AND beneficiary_id IS NOT NULL AND locality_id IS NOT NULL
GROUP BY department, grant_year, beneficiary_id
QUALIFY rank_no <= 10
