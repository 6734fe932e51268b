-- The registry's texts, cleaned.
WITH squeezed AS (
    SELECT beneficiary_id, revision,
           list_transform([document_no, full_name, address.street, address.place],
                          lambda t: trim(regexp_replace(t, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS texts
    FROM registrations
),
cleaned AS (
    SELECT beneficiary_id, revision,
           list_transform(texts, lambda t: if(translate(t, 'ADINOST', 'adinost')
                                              IN ('', 's/d', 'sin dato', '-'), NULL, t)) AS texts
    FROM squeezed
)
SELECT beneficiary_id, revision, texts[1] AS document_no, texts[2] AS full_name,
       texts[3] AS street, texts[4] AS place
FROM cleaned
