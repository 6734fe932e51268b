-- Each month's spending beside that of a year before.
WITH months AS (
    SELECT department, aid_type, grant_month, coalesce(sum(amount), 0) AS total_amount
    FROM star WHERE granted_on IS NOT NULL GROUP BY ALL
)
SELECT m.*,
       sum(m.total_amount) OVER (PARTITION BY m.department, m.aid_type, year(m.grant_month)
                                 ORDER BY m.grant_month) AS year_to_date,
       b.total_amount AS year_before,
       CAST(m.total_amount - b.total_amount AS DOUBLE) / nullif(b.total_amount, 0) AS growth
FROM months m
LEFT JOIN months b ON b.department IS NOT DISTINCT FROM m.department
                  AND b.aid_type IS NOT DISTINCT FROM m.aid_type
                  AND b.grant_month + INTERVAL 12 MONTH = m.grant_month
