-- NULL count per NOT NULL column of the clinic data tables, zero counts included.
SELECT 'ward' AS table_name, 'site' AS column_name, count(*) FILTER (WHERE site IS NULL) AS null_rows FROM ward
UNION ALL SELECT 'ward', 'num', count(*) FILTER (WHERE num IS NULL) FROM ward
UNION ALL SELECT 'ward', 'name', count(*) FILTER (WHERE name IS NULL) FROM ward
UNION ALL SELECT 'staff', 'id', count(*) FILTER (WHERE id IS NULL) FROM staff
UNION ALL SELECT 'visit', 'id', count(*) FILTER (WHERE id IS NULL) FROM visit
