-- Each year's spending by decile of vulnerability.
WITH ranked AS (
    SELECT grant_year, max(vulnerability) AS score, sum(amount) AS received,
           10 * (row_number() OVER (PARTITION BY grant_year ORDER BY score, beneficiary_id) - 1)
               // count(*) OVER (PARTITION BY grant_year) + 1 AS tenth
    FROM star
    WHERE granted_on IS NOT NULL AND amount > 0 AND vulnerability BETWEEN 0 AND 1
      AND beneficiary_id IS NOT NULL
    GROUP BY grant_year, beneficiary_id
)
SELECT grant_year, CAST(tenth AS INTEGER) AS decile, count(*) AS people, min(score) AS min_score,
       max(score) AS max_score, sum(received) AS total_amount,
       CAST(sum(received) AS DOUBLE) / sum(sum(received)) OVER (PARTITION BY grant_year)
           AS amount_share
FROM ranked GROUP BY grant_year, tenth
