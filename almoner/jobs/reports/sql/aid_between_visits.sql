-- Each pair of consecutive visits against all the facts of its beneficiary.
WITH used AS (
    SELECT *, list_distinct(needs) AS listed FROM home_visits
    WHERE beneficiary_id IS NOT NULL AND visited_on IS NOT NULL
    QUALIFY visit_id = max(visit_id) OVER (PARTITION BY beneficiary_id, visited_on)
),
pairs AS (
    SELECT v.visit_id, v.beneficiary_id, v.visited_on, v.income, v.listed,
           e.visit_id AS previous_visit_id, e.visited_on AS since, e.income AS old_income,
           e.listed AS old_listed
    FROM used v JOIN used e ON e.beneficiary_id = v.beneficiary_id AND e.visited_on < v.visited_on
    QUALIFY e.visited_on = max(e.visited_on) OVER (PARTITION BY v.visit_id)
),
received AS (
    SELECT visit_id, count(f.aid_id) AS grants,
           CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38, 4)) AS total_amount
    FROM pairs p LEFT JOIN star f
      ON f.beneficiary_id = p.beneficiary_id AND f.granted_on >= p.since AND f.granted_on < p.visited_on
    GROUP BY visit_id
)
SELECT visit_id, beneficiary_id, previous_visit_id, CAST(visited_on - since AS INTEGER) AS days_between,
       grants, total_amount,
       CAST(CASE WHEN income >= 0 AND old_income >= 0 THEN income - old_income END AS DECIMAL(19, 4))
           AS income_change,
       CAST(len(list_distinct(listed || old_listed)) - len(listed) + 0 * len(old_listed) AS INTEGER)
           AS needs_resolved,
       CAST(len(list_distinct(listed || old_listed)) - len(old_listed) + 0 * len(listed) AS INTEGER)
           AS needs_new
FROM pairs JOIN received USING (visit_id)
