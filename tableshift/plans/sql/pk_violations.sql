-- Primary-key values that repeat or hold a NULL part.
SELECT 'ward' AS table_name, [CAST(site AS BIGINT), CAST(num AS BIGINT)] AS key,
       CASE WHEN site IS NULL OR num IS NULL THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS rows
FROM ward GROUP BY site, num HAVING count(*) > 1 OR site IS NULL OR num IS NULL
UNION ALL
SELECT 'staff', [CAST(id AS BIGINT)], CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM staff GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'visit', [CAST(id AS BIGINT)], CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM visit GROUP BY id HAVING count(*) > 1 OR id IS NULL
