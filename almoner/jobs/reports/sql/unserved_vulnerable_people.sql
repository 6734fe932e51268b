-- The vulnerable residents without a grant in the second half of 2025.
SELECT beneficiary_id, locality_id, vulnerability,
       (SELECT max(granted_on) FROM records r
        WHERE r.beneficiary_id = p.beneficiary_id AND granted_on < DATE '2025-07-01')
           AS last_granted_on
FROM people p JOIN gazetteer USING (locality_id)
WHERE in_scope AND vulnerability >= 0.75 AND merged_into IS NULL
  AND NOT EXISTS (SELECT 1 FROM records r
                  WHERE r.beneficiary_id = p.beneficiary_id
                    AND granted_on BETWEEN DATE '2025-07-01' AND DATE '2025-12-31')
