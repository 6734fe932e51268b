-- The figures of a full load, without its batch id.
SELECT 'SUCCESS' AS status,
       (SELECT count(*) FROM aid_records) AS extracted,
       (SELECT count(*) FROM aid_records) - count(*) AS superseded,
       count(*) FILTER (flow = 'accepted') AS accepted,
       count(*) FILTER (flow = 'curated') AS curated,
       count(*) FILTER (flow = 'out_of_scope') AS out_of_scope,
       coalesce(sum(money) FILTER (flow = 'accepted'), 0) AS accepted_amount
FROM routed
