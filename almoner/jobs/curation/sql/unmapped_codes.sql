-- The match keys that the crosswalk lacks.
SELECT code_set, match_key, count(*) AS records, count(DISTINCT typed) AS spellings,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT 'aid_type' AS code_set, label_key AS match_key, aid_label AS typed, arrived_at FROM records
    UNION ALL
    SELECT 'channel', channel_key, channel, arrived_at FROM records
) used
WHERE match_key <> ''
  AND NOT EXISTS (SELECT 1 FROM code_map c WHERE c.code_set = used.code_set AND variant = match_key)
GROUP BY ALL
