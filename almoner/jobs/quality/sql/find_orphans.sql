-- The children whose reference fails.
SELECT *, if(parent_id IS NULL, 'null_reference', 'no_parent') AS reason
FROM (
    SELECT 'aid_records' AS child_table, aid_id AS child_id, beneficiary_id AS parent_id
    FROM records ANTI JOIN beneficiaries USING (beneficiary_id)
    UNION ALL
    SELECT 'home_visits', visit_id, beneficiary_id
    FROM home_visits ANTI JOIN beneficiaries USING (beneficiary_id)
    UNION ALL
    SELECT 'beneficiaries', beneficiary_id, locality_id
    FROM people ANTI JOIN localities USING (locality_id)
)
