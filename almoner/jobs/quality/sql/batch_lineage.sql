-- Each batch id's attempts, facts and members.
SELECT batch_id, count(attempt) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
       arg_max(status, attempt) AS last_status, min(started_at) AS first_started_at,
       count(aid_id) AS facts, count(person_sk) AS members, coalesce(sum(amount), 0) AS total_amount
FROM (
    SELECT batch_id, attempt, status, started_at FROM run_log
    UNION ALL BY NAME SELECT batch_id, aid_id, amount FROM mart_aid
    UNION ALL BY NAME SELECT batch_id, person_sk FROM mart_people
)
GROUP BY batch_id
