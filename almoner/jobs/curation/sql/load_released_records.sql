-- The waiting records that their deciding fix places in the province, as facts.
WITH deciding AS (
    SELECT * FROM geo_fixes
    QUALIFY row_number() OVER (PARTITION BY beneficiary_id
                               ORDER BY decided_on DESC NULLS LAST, fix_id DESC) = 1
)
SELECT aid_id, revision, r.beneficiary_id, d.locality_id, granted_on, aid_type, money AS amount,
       vulnerability
FROM routed r
JOIN deciding d ON d.beneficiary_id = r.beneficiary_id
JOIN gazetteer g ON g.locality_id = d.locality_id
WHERE r.outcome IN ('missing_locality', 'orphan_locality') AND g.in_scope AND money IS NOT NULL
