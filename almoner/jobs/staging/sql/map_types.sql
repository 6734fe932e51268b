-- The roll entries with typed values.
WITH dated AS (
    SELECT DISTINCT entry_id, born, members, income,
           CASE WHEN regexp_full_match(born, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(born, '%Y-%m-%d')
                WHEN regexp_full_match(born, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(born, '%d/%m/%Y') END AS instant
    FROM town_rolls
),
typed AS (
    SELECT *, CASE WHEN year(instant) >= 1 THEN CAST(instant AS DATE) END AS day,
           CASE WHEN regexp_full_match(members, '[0-9]{1,9}')
                THEN TRY_CAST(members AS INTEGER) END AS size,
           CASE WHEN regexp_full_match(income, '-?[0-9]{1,15}(\.[0-9]{1,4})?')
                THEN TRY_CAST(income AS DECIMAL(19, 4)) END AS money
    FROM dated
)
SELECT entry_id, day AS born, size AS members, money AS income,
       list_filter([if(t.born IS NOT NULL AND day IS NULL, 'born', NULL),
                    if(t.members IS NOT NULL AND size IS NULL, 'members', NULL),
                    if(t.income IS NOT NULL AND money IS NULL, 'income', NULL)],
                   lambda name: name IS NOT NULL) AS cast_errors
FROM typed t
