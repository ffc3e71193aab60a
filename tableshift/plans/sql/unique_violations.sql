-- Values repeated under the unique indexes ux_ward_name and ix_visit_seen.
SELECT 'ward' AS table_name, 'ux_ward_name' AS index_name, [name] AS key, count(*) AS rows
FROM ward WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'visit', 'ix_visit_seen', [CAST(seen AS VARCHAR), CAST(id AS VARCHAR)], count(*)
FROM visit WHERE seen IS NOT NULL AND id IS NOT NULL GROUP BY seen, id HAVING count(*) > 1
