-- What each of two loads of the same batch does to each table.
WITH applied AS (
    SELECT * FROM accepted_records a
    WHERE NOT EXISTS (SELECT 1 FROM mart_aid f WHERE f.aid_id = a.aid_id AND f.revision > a.revision)
),
amounts AS (
    SELECT money FROM applied
    UNION ALL
    SELECT amount FROM mart_aid WHERE aid_id NOT IN (SELECT aid_id FROM applied)
),
counts AS (
    SELECT 'mart_aid' AS table_name, count(*) AS incoming,
           count(*) FILTER (aid_id NOT IN (SELECT aid_id FROM mart_aid)) AS unseen,
           (SELECT count(*) FROM mart_aid) AS stored, (SELECT sum(money) FROM amounts) AS total
    FROM accepted_records
    UNION ALL
    SELECT 'mart_people', count(*),
           count(*) FILTER (beneficiary_id NOT IN (SELECT beneficiary_id FROM mart_people)),
           (SELECT count(*) FROM mart_people), NULL
    FROM (SELECT DISTINCT beneficiary_id FROM accepted_records)
    UNION ALL
    SELECT 'mart_places', count(*),
           count(*) FILTER (locality_id NOT IN (SELECT locality_id FROM mart_places)),
           (SELECT count(*) FROM mart_places), NULL
    FROM (SELECT DISTINCT locality_id FROM accepted_records)
)
SELECT 1 AS run_no, table_name, unseen AS inserted, incoming - unseen AS matched,
       stored + unseen AS rows_after, total AS total_amount
FROM counts
UNION ALL
SELECT 2, table_name, 0, incoming, stored + unseen, total FROM counts
