-- The facts after a full reload, counted under each dimension, with the members that have none.
WITH applied AS (
    SELECT * FROM routed r
    WHERE NOT EXISTS (SELECT 1 FROM mart_aid f WHERE f.aid_id = r.aid_id AND f.revision > r.revision)
),
loaded AS (
    SELECT beneficiary_id, locality_id, granted_on, money AS amount FROM applied WHERE outcome = 'accepted'
    UNION ALL
    SELECT beneficiary_id, locality_id, granted_on, amount FROM star ANTI JOIN applied USING (aid_id)
),
days AS (
    SELECT granted_on, 1 AS facts, amount FROM loaded
    UNION ALL
    SELECT CAST(unnest(generate_series(min(granted_on), max(granted_on), INTERVAL 1 DAY)) AS DATE), 0, NULL
    FROM loaded
),
entries AS (
    SELECT 'person' AS dimension_name, beneficiary_id AS natural_id, 1 AS facts, amount FROM loaded
    UNION ALL SELECT 'place', locality_id, 1, amount FROM loaded
    UNION ALL SELECT 'date', year(granted_on) * 10000 + month(granted_on) * 100 + day(granted_on), facts, amount
              FROM days
    UNION ALL SELECT unnest(['person', 'place', 'date']), NULL, 0, NULL
)
SELECT dimension_name, natural_id, CAST(sum(facts) AS BIGINT) AS facts,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 4)) AS total_amount
FROM entries GROUP BY ALL
