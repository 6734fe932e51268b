-- Walks back from the ends of the chains. Whoever is never reached leads into a cycle.
WITH RECURSIVE reached(beneficiary_id, outcome, survivor_id, hops) AS (
    SELECT beneficiary_id, if(merged_into IS NULL, 'resolved', 'dangling'),
           if(merged_into IS NULL, beneficiary_id, NULL), if(merged_into IS NULL, 0, NULL)
    FROM people WHERE merged_into IS NULL OR merged_into NOT IN (SELECT beneficiary_id FROM people)
    UNION ALL
    SELECT p.beneficiary_id, outcome, survivor_id, hops + 1
    FROM reached r JOIN people p ON p.merged_into = r.beneficiary_id
)
SELECT beneficiary_id, coalesce(outcome, 'cycle') AS outcome, survivor_id, hops
FROM people LEFT JOIN reached USING (beneficiary_id)
