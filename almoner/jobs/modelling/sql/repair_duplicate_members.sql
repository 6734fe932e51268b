-- Each retired key and what it held.
WITH members AS (
    SELECT 'mart_people' AS table_name, person_sk AS sk, beneficiary_id AS natural_id,
           count(aid_id) AS facts, sum(amount) AS total
    FROM mart_people LEFT JOIN mart_aid USING (person_sk) GROUP BY ALL
    UNION ALL
    SELECT 'mart_places', place_sk, locality_id, count(aid_id), sum(amount)
    FROM mart_places LEFT JOIN mart_aid USING (place_sk) GROUP BY ALL
)
SELECT table_name, sk AS retired_sk, min(sk) OVER (PARTITION BY table_name, natural_id) AS kept_sk,
       natural_id, facts AS facts_moved, coalesce(total, 0) AS amount_moved
FROM members QUALIFY sk > kept_sk
