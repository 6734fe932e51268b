-- Each record with its beneficiary's revision of that day.
SELECT aid_id, r.beneficiary_id, granted_on, p.revision AS beneficiary_revision, locality_id,
       vulnerability
FROM records r
LEFT JOIN registrations p
  ON p.beneficiary_id = r.beneficiary_id AND CAST(p.updated_at AS DATE) <= granted_on
QUALIFY row_number() OVER (PARTITION BY aid_id ORDER BY p.revision DESC) = 1
