-- The facts whose beneficiary lives somewhere else now.
SELECT aid_id, s.beneficiary_id, s.locality_id AS old_locality_id, p.locality_id AS new_locality_id,
       CASE WHEN in_scope THEN 'move' WHEN NOT in_scope THEN 'drop' ELSE 'curate' END AS action,
       amount
FROM star s
JOIN people p ON p.beneficiary_id = s.beneficiary_id
LEFT JOIN gazetteer g ON g.locality_id = p.locality_id
WHERE s.locality_id IS DISTINCT FROM p.locality_id
