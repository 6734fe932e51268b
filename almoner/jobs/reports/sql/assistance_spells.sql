-- A spell starts at each month that does not follow a month with a fact.
WITH months AS (
    SELECT beneficiary_id, aid_type, grant_month, count(*) AS grants, sum(amount) AS amount,
           date_diff('month', lag(grant_month) OVER (PARTITION BY beneficiary_id, aid_type
                                                     ORDER BY grant_month), grant_month) AS gap
    FROM star WHERE granted_on IS NOT NULL AND beneficiary_id IS NOT NULL
    GROUP BY 1, 2, 3
),
spells AS (
    SELECT *, max(grant_month) FILTER (gap IS DISTINCT FROM 1)
                  OVER (PARTITION BY beneficiary_id, aid_type ORDER BY grant_month) AS first_month
    FROM months
)
SELECT beneficiary_id, aid_type, first_month, max(grant_month) AS last_month,
       CAST(count(*) AS INTEGER) AS month_count, CAST(sum(grants) AS BIGINT) AS grants,
       coalesce(sum(amount), 0) AS total_amount
FROM spells GROUP BY ALL
