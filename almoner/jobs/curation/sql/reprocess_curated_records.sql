-- Each waiting record's outcome under its deciding fix.
WITH deciding AS (
    SELECT * FROM geo_fixes
    QUALIFY row_number() OVER (PARTITION BY beneficiary_id
                               ORDER BY decided_on DESC NULLS LAST, fix_id DESC) = 1
)
SELECT aid_id, r.beneficiary_id, fix_id, d.locality_id,
       CASE WHEN fix_id IS NULL THEN 'no_fix' WHEN g.in_scope IS NULL THEN 'bad_fix'
            WHEN NOT g.in_scope THEN 'out_of_scope' WHEN money IS NULL THEN 'invalid_amount'
            ELSE 'released' END AS outcome
FROM routed r
LEFT JOIN deciding d ON d.beneficiary_id = r.beneficiary_id
LEFT JOIN gazetteer g ON g.locality_id = d.locality_id
WHERE r.outcome IN ('missing_locality', 'orphan_locality')
