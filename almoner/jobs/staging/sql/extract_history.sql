-- The revisions up to the cut-off.
SELECT aid_id, revision, beneficiary_id, aid_label, channel, amount, granted_on, updated_at, note,
       revision = max(revision) OVER (PARTITION BY aid_id) AS is_current
FROM revisions WHERE updated_at IS NULL OR updated_at <= TIMESTAMP '2024-10-01'
