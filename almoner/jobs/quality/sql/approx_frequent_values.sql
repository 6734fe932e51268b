-- The values that hold at least 0.15% of the rows, counted exactly.
SELECT column_name, value_text, count(*) AS estimated_rows
FROM (SELECT CAST(beneficiary_id AS VARCHAR) AS beneficiary_id, aid_label, amount FROM aid_records)
     UNPIVOT (value_text FOR column_name IN (beneficiary_id, aid_label, amount))
GROUP BY ALL
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM aid_records)
