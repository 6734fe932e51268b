-- The grants that follow an equal one within three days.
SELECT aid_id, lag(aid_id) OVER same AS previous_aid_id, beneficiary_id, money AS amount, granted_on,
       CAST(granted_on - lag(granted_on) OVER same AS INTEGER) AS days_apart
FROM records
WHERE beneficiary_id IS NOT NULL AND granted_on IS NOT NULL AND money > 0
WINDOW same AS (PARTITION BY beneficiary_id, money ORDER BY granted_on, aid_id)
QUALIFY days_apart <= 3
