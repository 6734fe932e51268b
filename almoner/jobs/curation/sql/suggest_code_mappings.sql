-- Every unmapped key against every variant of its code set. DuckDB measures edits in bytes, so each
-- pair is first respelt with one byte per distinct letter.
WITH used AS (
    SELECT code_set, variant, count(*) AS records
    FROM (SELECT 'aid_type' AS code_set, label_key AS variant FROM records
          UNION ALL SELECT 'channel', channel_key FROM records)
    ANTI JOIN code_map USING (code_set, variant)
    WHERE variant NOT IN ('S/D', 'SIN DATO', '-')
    GROUP BY ALL
),
pairs AS (
    SELECT u.*, standard,
           array_to_string(list_distinct(string_split(u.variant || c.variant, '')), '') AS letters,
           'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789' AS bytes,
           levenshtein(translate(u.variant, letters, bytes), translate(c.variant, letters, bytes))
               AS edits
    FROM used u JOIN code_map c ON c.code_set = u.code_set AND u.variant <> '' AND c.variant <> ''
)
SELECT code_set, variant, CASE WHEN count(DISTINCT standard) = 1 THEN min(standard) END AS standard,
       CAST(edits AS INTEGER) AS distance, count(*) AS candidates, records
FROM pairs WHERE edits <= 2
GROUP BY code_set, variant, edits, records
QUALIFY edits = min(edits) OVER (PARTITION BY code_set, variant)
