-- The revisions after the cursor, with signed money.
SELECT aid_id, revision, beneficiary_id, aid_label, signed AS amount,
       r.amount IS NOT NULL AND signed IS NULL AS amount_error,
       granted_on, updated_at, max(updated_at) OVER () AS next_cursor
FROM (SELECT *, CASE WHEN regexp_full_match(amount, '-?[0-9]{1,15}(\.[0-9]{1,4})?')
                     THEN TRY_CAST(amount AS DECIMAL(19, 4)) END AS signed
      FROM revisions) r, progress
WHERE reached IS NULL OR updated_at > reached
