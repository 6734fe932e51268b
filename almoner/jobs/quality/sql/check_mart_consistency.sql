-- The violations of each check.
WITH verdicts AS (
    SELECT amount,
           [beneficiary_id IS NULL,
            locality_id IS NULL,
            amount IS NULL OR amount < 0,
            vulnerability < 0 OR vulnerability > 1,
            locality_id IS NOT NULL
                AND locality_id NOT IN (SELECT locality_id FROM gazetteer WHERE in_scope),
            batch_id IS NULL OR batch_id NOT IN (SELECT batch_id FROM successes)] AS fails
    FROM star
)
SELECT check_name, count(fails) AS violations, coalesce(sum(amount), 0) AS amount_affected
FROM (VALUES (1, 'dangling_person'), (2, 'dangling_place'), (3, 'bad_amount'), (4, 'bad_index'),
             (5, 'outside_province'), (6, 'unlogged_batch')) checks(n, check_name)
LEFT JOIN verdicts ON fails[n]
GROUP BY check_name
UNION ALL
SELECT 'repeated_people', count(*) - count(DISTINCT beneficiary_id), NULL FROM mart_people
UNION ALL
SELECT 'repeated_places', count(*) - count(DISTINCT locality_id), NULL FROM mart_places
