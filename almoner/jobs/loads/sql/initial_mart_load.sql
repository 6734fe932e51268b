-- One fact per accepted record. Surrogate keys and the batch id are open and left out.
SELECT aid_id, revision, beneficiary_id, locality_id, granted_on, aid_type, money AS amount,
       vulnerability
FROM accepted_records
