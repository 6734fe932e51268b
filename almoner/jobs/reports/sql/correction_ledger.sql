-- Each revision beside the one before it; those that differ post a reversal and an entry.
WITH paired AS (
    SELECT aid_id, revision, arrived_at, beneficiary_id, granted_on, money,
           outcome = 'accepted' AS stands,
           coalesce(lag(outcome) OVER in_order = 'accepted', false) AS stood,
           lag(beneficiary_id) OVER in_order AS old_beneficiary_id,
           lag(granted_on) OVER in_order AS old_granted_on,
           lag(money) OVER in_order AS old_money
    FROM routed_revisions
    WINDOW in_order AS (PARTITION BY aid_id ORDER BY revision)
),
changed AS (
    SELECT * FROM paired
    WHERE NOT (stands AND stood AND beneficiary_id = old_beneficiary_id AND money = old_money
               AND granted_on IS NOT DISTINCT FROM old_granted_on)
)
SELECT aid_id, revision, 'entry' AS posting, arrived_at AS posted_at, beneficiary_id, granted_on,
       money AS amount
FROM changed WHERE stands
UNION ALL
SELECT aid_id, revision, 'reversal', arrived_at, old_beneficiary_id, old_granted_on, -old_money
FROM changed WHERE stood
