-- The manifest of pages of 1,000 ids.
SELECT CAST((CAST(aid_id AS HUGEINT) - (aid_id % 1000 + 1000) % 1000) // 1000 AS BIGINT) AS page_no,
       count(*) AS row_count, count(DISTINCT aid_id) AS records,
       min(aid_id) AS first_id, max(aid_id) AS last_id, max(updated_at) AS last_updated_at
FROM aid_records GROUP BY 1
