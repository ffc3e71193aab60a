-- Pre-load summary per clinic table: rows, and rows failing each check.
WITH rejected AS (
    SELECT 'ward' AS table_name, count(*) AS n FROM (SELECT *, ['name:width'] AS reasons FROM ward WHERE length(name) > 40)
    UNION ALL SELECT 'staff', count(*) FROM (SELECT *, [r FOR r IN [CASE WHEN length(name) > 60 THEN 'name:width' END,
                       CASE WHEN length(login) > 8 THEN 'login:width' END] IF r IS NOT NULL] AS reasons
FROM staff
WHERE length(name) > 60 OR length(login) > 8)
    UNION ALL SELECT 'visit', count(*) FROM (SELECT *, [r FOR r IN [CASE WHEN abs(fee) >= 100000000 THEN 'fee:precision' END,
                       CASE WHEN length(status) > 10 THEN 'status:width' END] IF r IS NOT NULL] AS reasons
FROM visit
WHERE abs(fee) >= 100000000 OR length(status) > 10)
), nulls AS (
    SELECT table_name, sum(null_rows) AS n FROM (SELECT 'ward' AS table_name, 'site' AS column_name, count(*) FILTER (WHERE site IS NULL) AS null_rows FROM ward
UNION ALL SELECT 'ward', 'num', count(*) FILTER (WHERE num IS NULL) FROM ward
UNION ALL SELECT 'ward', 'name', count(*) FILTER (WHERE name IS NULL) FROM ward
UNION ALL SELECT 'staff', 'id', count(*) FILTER (WHERE id IS NULL) FROM staff
UNION ALL SELECT 'visit', 'id', count(*) FILTER (WHERE id IS NULL) FROM visit) GROUP BY table_name
), keys AS (
    SELECT table_name, sum(rows) AS n FROM (SELECT 'ward' AS table_name, [CAST(site AS BIGINT), CAST(num AS BIGINT)] AS key,
       CASE WHEN site IS NULL OR num IS NULL THEN 'null' ELSE 'duplicate' END AS reason, count(*) AS rows
FROM ward GROUP BY site, num HAVING count(*) > 1 OR site IS NULL OR num IS NULL
UNION ALL
SELECT 'staff', [CAST(id AS BIGINT)], CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM staff GROUP BY id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'visit', [CAST(id AS BIGINT)], CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END, count(*)
FROM visit GROUP BY id HAVING count(*) > 1 OR id IS NULL) GROUP BY table_name
), uniques AS (
    SELECT table_name, sum(rows) AS n FROM (SELECT 'ward' AS table_name, 'ux_ward_name' AS index_name, [name] AS key, count(*) AS rows
FROM ward WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'visit', 'ix_visit_seen', [CAST(seen AS VARCHAR), CAST(id AS VARCHAR)], count(*)
FROM visit WHERE seen IS NOT NULL AND id IS NOT NULL GROUP BY seen, id HAVING count(*) > 1) GROUP BY table_name
), orphans AS (
    SELECT table_name, sum(rows) AS n FROM (SELECT 'fk_visit_ward' AS fk_name, 'visit' AS table_name, [CAST(site AS BIGINT), CAST(num AS BIGINT)] AS key,
       count(*) AS rows
FROM visit v
WHERE site IS NOT NULL AND num IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ward w WHERE w.site = v.site AND w.num = v.num)
GROUP BY site, num
UNION ALL
SELECT 'fk_visit_staff', 'visit', [CAST(staff_id AS BIGINT)], count(*)
FROM visit v
WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.id = v.staff_id)
GROUP BY staff_id
UNION ALL
SELECT 'fk_staff_boss', 'staff', [CAST(boss AS BIGINT)], count(*)
FROM staff c
WHERE boss IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.id = c.boss)
GROUP BY boss) GROUP BY table_name
), counts AS (
    SELECT 'ward' AS table_name, count(*) AS rows FROM ward
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'visit', count(*) FROM visit
), report AS (
    SELECT c.table_name, c.rows,
           CAST(coalesce(r.n, 0) AS BIGINT) AS rejected, CAST(coalesce(n.n, 0) AS BIGINT) AS null_cells,
           CAST(coalesce(k.n, 0) AS BIGINT) AS key_rows, CAST(coalesce(u.n, 0) AS BIGINT) AS unique_rows,
           CAST(coalesce(o.n, 0) AS BIGINT) AS orphan_rows
    FROM counts c
    LEFT JOIN rejected r ON r.table_name = c.table_name
    LEFT JOIN nulls n ON n.table_name = c.table_name
    LEFT JOIN keys k ON k.table_name = c.table_name
    LEFT JOIN uniques u ON u.table_name = c.table_name
    LEFT JOIN orphans o ON o.table_name = c.table_name
)
SELECT *, rejected + null_cells + key_rows + unique_rows + orphan_rows = 0 AS clean FROM report
