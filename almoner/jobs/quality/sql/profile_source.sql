-- The profile of each column.
WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM aid_records)
         UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (text IS NULL), 0) AS BIGINT) AS null_count,
       count(text) AS distinct_count,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
       CASE WHEN column_name IN ('aid_label', 'channel', 'amount', 'note')
            THEN CAST(max(length(text)) AS INTEGER) END AS max_length
FROM unnest(['aid_id', 'revision', 'beneficiary_id', 'aid_label', 'channel', 'amount', 'granted_on',
             'updated_at', 'arrived_at', 'note']) names(column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
