-- Every place name against every locality. DuckDB measures edits in bytes, so each pair is first
-- respelt with one byte per distinct letter.
WITH unplaced AS (
    SELECT beneficiary_id,
           translate(upper(trim(regexp_replace(address.place, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))),
                     'ÁÉÍÓÚÜ', 'AEIOUU') AS typed
    FROM people ANTI JOIN localities USING (locality_id)
),
names AS (
    SELECT locality_id,
           translate(upper(trim(regexp_replace(locality, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))),
                     'ÁÉÍÓÚÜ', 'AEIOUU') AS listed
    FROM localities
),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(typed || listed, '')), '') AS letters,
           'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789' AS bytes
    FROM unplaced JOIN names
      ON typed <> '' AND listed <> '' AND abs(length(typed) - length(listed)) <= 2
),
closest AS (
    SELECT beneficiary_id, locality_id,
           levenshtein(translate(typed, letters, bytes), translate(listed, letters, bytes)) AS edits
    FROM pairs WHERE edits <= 2
    QUALIFY edits = min(edits) OVER (PARTITION BY beneficiary_id)
)
SELECT beneficiary_id, min(locality_id) AS suggested_id, CAST(min(edits) AS INTEGER) AS distance,
       count(locality_id) AS candidates
FROM unplaced LEFT JOIN closest USING (beneficiary_id)
GROUP BY beneficiary_id
