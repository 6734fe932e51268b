-- The validity periods of locality and score.
WITH starts AS (
    SELECT beneficiary_id, revision AS first_revision, locality_id, raw_score,
           max(updated_at) OVER ordered AS valid_from
    FROM registrations
    WINDOW ordered AS (PARTITION BY beneficiary_id ORDER BY revision)
    QUALIFY row_number() OVER ordered = 1
         OR locality_id IS DISTINCT FROM lag(locality_id) OVER ordered
         OR raw_score IS DISTINCT FROM lag(raw_score) OVER ordered
)
SELECT *, lead(valid_from) OVER periods AS valid_to,
       lead(first_revision) OVER periods IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY beneficiary_id ORDER BY first_revision)
