-- The registry rows of 2025.
SELECT beneficiary_id, revision, full_name, address.place AS place, accounts, raw_score, updated_at
FROM beneficiaries WHERE year(updated_at) = 2025
