-- The facts of successful batches.
SELECT * FROM mart_aid WHERE batch_id IN (SELECT batch_id FROM successes)
