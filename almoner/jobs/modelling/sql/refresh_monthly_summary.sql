-- A fresh summary of the corrected facts, against one of the facts as they were.
WITH states AS (
    SELECT false AS is_after, granted_on, place_sk, amount FROM mart_aid
    UNION ALL
    SELECT true, if(r.aid_id IS NULL, f.granted_on, r.granted_on), place_sk,
           if(r.aid_id IS NULL, f.amount, money)
    FROM mart_aid f LEFT JOIN records r ON r.aid_id = f.aid_id AND r.revision >= f.revision
    WHERE r.aid_id IS NULL OR money IS NOT NULL
)
SELECT CAST(date_trunc('month', granted_on) AS DATE) AS grant_month, place_sk,
       count(*) FILTER (is_after) AS facts,
       coalesce(sum(amount) FILTER (is_after), 0) AS total_amount,
       facts - count(*) FILTER (NOT is_after) AS facts_change,
       total_amount - coalesce(sum(amount) FILTER (NOT is_after), 0) AS amount_change
FROM states GROUP BY 1, 2
