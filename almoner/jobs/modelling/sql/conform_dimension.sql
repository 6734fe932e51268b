-- The winning candidate of each document.
WITH candidates AS (
    SELECT document_key, 'registry' AS origin, beneficiary_id AS origin_id, clean_name AS full_name,
           updated_at AS changed_at
    FROM people
    UNION
    SELECT nullif(ltrim(regexp_replace(document_no, '[^0-9]', '', 'g'), '0'), ''), 'town', entry_id,
           nullif(trim(regexp_replace(full_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), ''), listed_at
    FROM town_rolls
)
SELECT document_key, origin, origin_id, full_name,
       count(*) FILTER (origin = 'registry') OVER (PARTITION BY document_key) AS registry_rows,
       count(*) FILTER (origin = 'town') OVER (PARTITION BY document_key) AS town_rows
FROM candidates WHERE document_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_key
                           ORDER BY changed_at DESC NULLS LAST, origin, origin_id DESC) = 1
