-- The violations of each rule.
WITH counted AS (
    SELECT 'aid_records' AS table_name, count(*) AS rows_checked,
           unnest(['beneficiary_filled', 'amount_format', 'date_range', 'key_unique']) AS rule_name,
           unnest([count(*) FILTER (beneficiary_id IS NULL),
                   count(*) FILTER (NOT regexp_full_match(amount, '-?[0-9]{1,15}(\.[0-9]{1,4})?')),
                   count(*) FILTER (year(granted_on) NOT BETWEEN 2000 AND 2025),
                   count(*) - count(DISTINCT (aid_id, revision))]) AS violations
    FROM aid_records
    UNION ALL
    SELECT 'beneficiaries', count(*),
           unnest(['locality_filled', 'sex_domain', 'score_range', 'key_unique']),
           unnest([count(*) FILTER (locality_id IS NULL),
                   count(*) FILTER (sex NOT IN ('F', 'M', 'X')),
                   count(*) FILTER (raw_score NOT BETWEEN 0 AND 200),
                   count(*) - count(DISTINCT (beneficiary_id, revision))])
    FROM beneficiaries
)
SELECT table_name, rule_name, rows_checked, violations, violations = 0 AS passed FROM counted
