-- Each revision's standard codes.
SELECT aid_id, revision, aid_type, coalesce(c.standard, 'UNKNOWN') AS channel
FROM routed_revisions LEFT JOIN code_map c ON c.code_set = 'channel' AND c.variant = channel_key
