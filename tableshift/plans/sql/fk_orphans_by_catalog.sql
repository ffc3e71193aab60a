-- Orphan keys of every declared foreign key, from one row per table row and key column.
WITH place AS (
    SELECT db_id, table_id, column_id, column_name,
           row_number() OVER (PARTITION BY db_id, table_id ORDER BY column_id) AS at
    FROM systabcol),
owned AS (
    SELECT t.db_id, t.table_id, t.table_name
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator WHERE u.user_name = 'dba'),
clinic AS (
    SELECT 'ward' AS name, row_number() OVER () AS row, MAP {'site': site::VARCHAR, 'num': num::VARCHAR} AS cells FROM ward
    UNION ALL SELECT 'staff', row_number() OVER (), MAP {'id': id::VARCHAR, 'boss': boss::VARCHAR} FROM staff
    UNION ALL SELECT 'visit', row_number() OVER (), MAP {'id': id::VARCHAR, 'site': site::VARCHAR, 'num': num::VARCHAR,
                                                         'staff_id': staff_id::VARCHAR} FROM visit),
other AS (SELECT db_id, table_id, row_number() OVER () AS row, cells FROM source_rows),
cell AS (
    SELECT o.db_id, o.table_id, o.row, p.column_id, o.cells[p.at] AS value
    FROM other o JOIN place p USING (db_id, table_id)
    WHERE (o.db_id, o.table_id) NOT IN (SELECT (db_id, table_id) FROM owned
                                        WHERE db_id = 1 AND table_name IN ('ward', 'staff', 'visit'))
    UNION ALL
    SELECT t.db_id, t.table_id, c.row, p.column_id, c.cells[p.column_name]
    FROM clinic c JOIN owned t ON t.db_id = 1 AND t.table_name = c.name JOIN place p USING (db_id, table_id)),
key AS (
    SELECT i.db_id, i.table_id, i.index_id, c.row, list(c.value ORDER BY i.sequence) AS key,
           count(*) = count(c.value) AS whole
    FROM sysidxcol i JOIN cell c USING (db_id, table_id, column_id)
    GROUP BY ALL)
SELECT f.db_id, f.foreign_table_id AS table_id, t.table_name, i.index_name AS fk_name, p.table_name AS ref_table,
       k.key, count(*) AS rows
FROM sysfkey f
JOIN owned p ON p.db_id = f.db_id AND p.table_id = f.primary_table_id
JOIN systab t ON t.db_id = f.db_id AND t.table_id = f.foreign_table_id
JOIN sysidx i ON i.db_id = f.db_id AND i.table_id = f.foreign_table_id AND i.index_id = f.foreign_index_id
             AND i.index_category = 2
JOIN key k ON k.db_id = f.db_id AND k.table_id = f.foreign_table_id AND k.index_id = f.foreign_index_id AND k.whole
WHERE (f.db_id, f.primary_table_id) IN (SELECT (db_id, table_id) FROM cell)
  AND NOT EXISTS (SELECT 1 FROM key r WHERE r.db_id = f.db_id AND r.table_id = f.primary_table_id
                  AND r.index_id = f.primary_index_id AND r.whole AND r.key = k.key)
GROUP BY ALL
