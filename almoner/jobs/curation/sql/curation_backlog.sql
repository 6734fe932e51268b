-- The broken references, ranked by the money they hold.
SELECT outcome AS reason, if(outcome = 'orphan_locality', locality_id, beneficiary_id) AS ref_id,
       count(*) AS records, coalesce(sum(money), 0) AS held_amount,
       min(arrived_at) AS waiting_since, rank() OVER (ORDER BY held_amount DESC) AS priority
FROM routed WHERE outcome IN ('orphan_beneficiary', 'missing_locality', 'orphan_locality')
GROUP BY 1, 2
