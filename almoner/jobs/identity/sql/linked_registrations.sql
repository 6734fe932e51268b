-- The transitive closure of shared documents and accounts.
WITH RECURSIVE holdings AS (
    SELECT beneficiary_id, 'document' AS kind, document_key AS token FROM people
    UNION
    SELECT beneficiary_id, 'account', unnest(accounts) FROM people
),
links AS (
    SELECT DISTINCT a.beneficiary_id AS one, b.beneficiary_id AS other
    FROM holdings a JOIN holdings b USING (kind, token) WHERE token <> ''
),
reach(beneficiary_id, origin) AS (
    SELECT beneficiary_id, beneficiary_id FROM people
    UNION
    SELECT other, origin FROM reach JOIN links ON one = beneficiary_id WHERE other > origin
)
SELECT beneficiary_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY beneficiary_id
