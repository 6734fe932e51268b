-- The records of the province.
SELECT aid_id, beneficiary_id, locality_id, locality, department FROM routed WHERE in_scope
