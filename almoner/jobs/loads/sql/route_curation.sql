-- Every record's outcome.
SELECT aid_id, revision, beneficiary_id, outcome FROM routed
