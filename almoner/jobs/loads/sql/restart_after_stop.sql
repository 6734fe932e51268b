-- Where an uninterrupted load leaves each record, and in which batch.
SELECT aid_id, revision, if(flow = 'accepted', 'fact', 'curation') AS stored_in,
       CASE WHEN updated_at > TIMESTAMP '2025-05-01' THEN 3
            WHEN updated_at > TIMESTAMP '2024-10-01' THEN 2 ELSE 1 END AS batch_no
FROM routed WHERE flow <> 'out_of_scope'
