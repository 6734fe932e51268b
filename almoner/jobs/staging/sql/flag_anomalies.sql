-- The rules that each revision breaks.
SELECT *, len(broken) > 0 AS is_anomalous
FROM (
    SELECT aid_id, revision,
           list_filter([
               if(beneficiary_id IS NULL, 'no_beneficiary', NULL),
               if(money IS NULL, 'bad_amount', NULL),
               if(granted_on IS NULL OR granted_on < DATE '2000-01-01'
                  OR granted_on > CAST(arrived_at AS DATE), 'bad_date', NULL),
               if(updated_at IS NULL OR updated_at > arrived_at, 'bad_cursor', NULL)
           ], lambda name: name IS NOT NULL) AS broken
    FROM revisions
)
