-- The accepted and the curated records.
SELECT aid_id, flow, beneficiary_id, clean_name AS full_name, locality_id, aid_type,
       money AS amount, vulnerability
FROM routed WHERE flow <> 'out_of_scope'
