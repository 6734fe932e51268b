-- Consecutive keys for the new members.
SELECT beneficiary_id,
       (SELECT greatest(coalesce(max(person_sk), 0), 0) FROM mart_people)
           + row_number() OVER (ORDER BY beneficiary_id) AS person_sk
FROM people WHERE beneficiary_id NOT IN (SELECT beneficiary_id FROM mart_people)
