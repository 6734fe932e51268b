-- The dimension after the merge, without person_sk, which is open for new members.
WITH merging AS (
    SELECT * FROM mart_people QUALIFY person_sk = min(person_sk) OVER (PARTITION BY beneficiary_id)
),
changed AS (
    SELECT p.beneficiary_id, m.person_sk AS old_sk, p.full_name, p.sex, p.birth_date, p.locality_id,
           'merge-1' AS batch_id, if(m.person_sk IS NULL, 'inserted', 'updated') AS action
    FROM people p LEFT JOIN merging m ON m.beneficiary_id = p.beneficiary_id
    WHERE m.person_sk IS NULL
       OR p.full_name IS DISTINCT FROM m.full_name OR p.sex IS DISTINCT FROM m.sex
       OR p.birth_date IS DISTINCT FROM m.birth_date OR p.locality_id IS DISTINCT FROM m.locality_id
)
SELECT * FROM changed
UNION ALL
SELECT beneficiary_id, person_sk, full_name, sex, birth_date, locality_id, batch_id, 'unchanged'
FROM mart_people WHERE NOT EXISTS (SELECT 1 FROM changed WHERE old_sk = person_sk)
