-- The size and greatest key of each table at each stage.
WITH early AS (
    SELECT * FROM mart_aid WHERE granted_on < DATE '2023-01-01'
),
stored AS (
    SELECT 'mart_aid' AS table_name, aid_id AS id, aid_id IN (SELECT aid_id FROM early) AS is_early
    FROM mart_aid
    UNION ALL
    SELECT 'mart_people', person_sk, person_sk IN (SELECT person_sk FROM early) FROM mart_people
    UNION ALL
    SELECT 'mart_places', place_sk, place_sk IN (SELECT place_sk FROM early) FROM mart_places
)
SELECT stage, t.table_name, count(id) AS row_count, max(id) AS max_key
FROM (VALUES ('empty'), ('first'), ('failed'), ('second')) stages(stage)
JOIN (VALUES ('mart_aid'), ('mart_people'), ('mart_places')) t(table_name) ON true
LEFT JOIN stored s
  ON s.table_name = t.table_name AND (stage = 'second' OR stage <> 'empty' AND is_early)
GROUP BY ALL
