-- The views that the statements in the sql folders build on.
WITH revisions AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount, '[0-9]{1,15}(\.[0-9]{1,4})?')
                THEN TRY_CAST(amount AS DECIMAL(19, 4)) END AS money,
           translate(upper(trim(regexp_replace(aid_label, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))),
                     'ÁÉÍÓÚÜ', 'AEIOUU') AS label_key,
           translate(upper(trim(regexp_replace(channel, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))),
                     'ÁÉÍÓÚÜ', 'AEIOUU') AS channel_key,
           count(*) OVER (PARTITION BY aid_id, revision) AS deliveries,
           revision = max(revision) OVER (PARTITION BY aid_id) AS is_latest
    FROM aid_records
    QUALIFY row_number() OVER (PARTITION BY aid_id, revision) = 1
),
records AS (
    SELECT * FROM revisions WHERE is_latest
),
registrations AS (
    SELECT *,
           nullif(trim(regexp_replace(full_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS clean_name,
           nullif(ltrim(regexp_replace(document_no, '[^0-9]', '', 'g'), '0'), '') AS document_key,
           CAST(CASE WHEN raw_score <= 0 THEN 0
                     WHEN raw_score >= 200 THEN 100
                     ELSE (CAST(raw_score * 100 AS INTEGER) + 100) // 200
                END * 0.01 AS DECIMAL(3, 2)) AS vulnerability
    FROM beneficiaries
    QUALIFY row_number() OVER (PARTITION BY beneficiary_id, revision) = 1
),
people AS (
    SELECT * FROM registrations QUALIFY revision = max(revision) OVER (PARTITION BY beneficiary_id)
),
gazetteer AS (
    SELECT *,
           upper(trim(regexp_replace(province, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) = 'SALTA' AS in_scope
    FROM localities
),
routed_revisions AS (
    SELECT r.*, p.locality_id, p.vulnerability, p.clean_name, g.locality, g.department, g.in_scope,
           coalesce(c.standard, 'UNKNOWN') AS aid_type,
           CASE WHEN p.beneficiary_id IS NULL THEN 'orphan_beneficiary'
                WHEN p.locality_id IS NULL THEN 'missing_locality'
                WHEN g.in_scope IS NULL THEN 'orphan_locality'
                WHEN NOT g.in_scope THEN 'out_of_scope'
                WHEN r.money IS NULL THEN 'invalid_amount'
                ELSE 'accepted' END AS outcome,
           CASE WHEN outcome IN ('accepted', 'out_of_scope') THEN outcome ELSE 'curated' END AS flow
    FROM revisions r
    LEFT JOIN people p ON p.beneficiary_id = r.beneficiary_id
    LEFT JOIN gazetteer g ON g.locality_id = p.locality_id
    LEFT JOIN code_map c ON c.code_set = 'aid_type' AND c.variant = r.label_key
),
routed AS (
    SELECT * FROM routed_revisions WHERE is_latest
),
accepted_records AS (
    SELECT * FROM routed WHERE outcome = 'accepted'
),
successes AS (
    SELECT * FROM run_log WHERE status = 'SUCCESS'
),
progress AS (
    SELECT max(cursor_hi) AS reached FROM successes
),
star AS (
    SELECT f.*, p.beneficiary_id, p.sex, p.birth_date, l.locality_id, l.department,
           CAST(year(f.granted_on) AS INTEGER) AS grant_year,
           CAST(date_trunc('month', f.granted_on) AS DATE) AS grant_month
    FROM mart_aid f
    LEFT JOIN mart_people p ON p.person_sk = f.person_sk
    LEFT JOIN mart_places l ON l.place_sk = f.place_sk
)
