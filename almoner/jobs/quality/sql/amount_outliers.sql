-- The facts more than ten median deviations from their group's median.
WITH facts AS (
    SELECT aid_id, aid_type, grant_year, amount FROM star
    WHERE amount IS NOT NULL AND granted_on IS NOT NULL
),
medians AS (
    SELECT aid_type, grant_year, list_sort(list(amount)) AS amounts,
           (count(*) + 1) // 2 AS middle, amounts[middle] AS median_amount
    FROM facts GROUP BY 1, 2
),
norms AS (
    SELECT aid_type, grant_year, median_amount,
           list_sort(list_transform(amounts, lambda a: abs(a - median_amount)))[middle] AS deviation
    FROM medians
)
SELECT f.*, median_amount, CAST(deviation AS DECIMAL(20, 4)) AS median_deviation
FROM facts f JOIN norms n ON n.aid_type IS NOT DISTINCT FROM f.aid_type AND n.grant_year = f.grant_year
WHERE deviation > 0 AND abs(amount - median_amount) > 10 * deviation
