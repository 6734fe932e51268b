-- Each stage's facts worked out afresh. A fact is stamped if the stage before did not have it.
WITH stages(stage_no, stage) AS (
    VALUES (1, 'load'), (2, 'release'), (3, 'increment'), (4, 'repeat'), (5, 'restate')
),
deciding AS (
    SELECT * FROM geo_fixes
    QUALIFY row_number() OVER (PARTITION BY beneficiary_id ORDER BY decided_on DESC NULLS LAST, fix_id DESC) = 1
),
fixed_into_scope AS (
    SELECT beneficiary_id FROM deciding JOIN gazetteer USING (locality_id) WHERE in_scope
),
seen AS (
    SELECT stage_no, r.* FROM stages JOIN routed_revisions r
      ON stage_no > 2 OR updated_at IS NULL OR updated_at <= TIMESTAMP '2025-01-01'
    QUALIFY revision = max(revision) OVER (PARTITION BY stage_no, aid_id)
),
held AS (
    SELECT stage_no, aid_id, revision, money, outcome <> 'accepted' AS is_fixed FROM seen
    WHERE outcome = 'accepted'
       OR stage_no > 1 AND outcome IN ('missing_locality', 'orphan_locality') AND money IS NOT NULL
          AND beneficiary_id IN (SELECT beneficiary_id FROM fixed_into_scope)
)
SELECT stage, count(h.aid_id) AS facts,
       CAST(coalesce(sum(h.money), 0) AS DECIMAL(38, 4)) AS total_amount,
       count(h.aid_id) FILTER (h.is_fixed) AS fixed_facts,
       count(h.aid_id) FILTER (earlier.aid_id IS NULL) AS stamped
FROM stages s
LEFT JOIN held h ON h.stage_no = s.stage_no
LEFT JOIN held earlier
  ON earlier.stage_no = h.stage_no - 1 AND earlier.aid_id = h.aid_id AND earlier.revision = h.revision
GROUP BY stage
