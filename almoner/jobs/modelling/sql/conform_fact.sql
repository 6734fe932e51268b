-- The accepted records per month, beneficiary and type.
SELECT CAST(date_trunc('month', granted_on) AS DATE) AS grant_month, beneficiary_id, aid_type,
       locality_id, count(*) AS grants, sum(money) AS total_amount
FROM accepted_records GROUP BY ALL
