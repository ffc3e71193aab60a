-- Every list of child columns tried against every primary key, on all rows.
WITH owned AS (
    SELECT t.db_id, t.table_id, t.table_name
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator WHERE u.user_name = 'dba'),
names AS (SELECT db_id, table_id, list(column_name ORDER BY column_id) AS names FROM systabcol GROUP BY ALL),
clinic AS (
    SELECT 'ward' AS name, MAP {'site': site::VARCHAR, 'num': num::VARCHAR, 'name': name, 'beds': beds::VARCHAR, 'opened': opened::VARCHAR} AS cells FROM ward
    UNION ALL SELECT 'staff', MAP {'id': id::VARCHAR, 'boss': boss::VARCHAR, 'name': name, 'login': login,
                                   'hired': strftime(hired, '%Y-%m-%d %H:%M:%S.%f')} FROM staff
    UNION ALL SELECT 'visit', MAP {'id': id::VARCHAR, 'site': site::VARCHAR, 'num': num::VARCHAR, 'staff_id': staff_id::VARCHAR, 'seen': seen::VARCHAR,
                                   'admitted': strftime(admitted, '%Y-%m-%d %H:%M:%S.%f'), 'fee': fee::VARCHAR, 'status': status, 'memo': memo,
                                   'photo': '0x' || lower(hex(photo)), 'modified': strftime(modified, '%Y-%m-%d %H:%M:%S.%f')} FROM visit),
data AS (
    SELECT db_id, table_id, cells FROM source_rows
    WHERE (db_id, table_id) NOT IN (SELECT (db_id, table_id) FROM owned WHERE db_id = 1 AND table_name IN ('ward', 'staff', 'visit'))
    UNION ALL
    SELECT t.db_id, t.table_id, list_transform(n.names, lambda n: c.cells[n])
    FROM clinic c JOIN owned t ON t.db_id = 1 AND t.table_name = c.name JOIN names n USING (db_id, table_id)),
key AS (
    SELECT i.db_id, i.table_id, list(list_position(n.names, c.column_name) ORDER BY i.sequence) AS key
    FROM sysidxcol i JOIN systabcol c USING (db_id, table_id, column_id) JOIN names n USING (db_id, table_id)
    WHERE i.index_id = 0 AND (i.db_id, i.table_id) IN (SELECT (db_id, table_id) FROM data)
    GROUP BY ALL),
parent AS (
    SELECT DISTINCT k.db_id, k.table_id AS ref_table_id, list_transform(k.key, lambda i: d.cells[i]) AS value
    FROM key k JOIN data d USING (db_id, table_id)),
candidate AS (
    WITH RECURSIVE grown AS (
        SELECT n.db_id, n.table_id, k.table_id AS ref_table_id, k.key, []::BIGINT[] AS cols
        FROM key k JOIN names n USING (db_id) WHERE (n.db_id, n.table_id) IN (SELECT (db_id, table_id) FROM data)
        UNION ALL
        SELECT g.db_id, g.table_id, g.ref_table_id, g.key, list_append(g.cols, i.i)
        FROM grown g JOIN names n USING (db_id, table_id), range(1, 100) i(i)
        WHERE i.i <= len(n.names) AND len(g.cols) < len(g.key) AND NOT list_contains(g.cols, i.i))
    SELECT * FROM grown WHERE len(cols) = len(key) AND NOT (table_id = ref_table_id AND cols = key)),
held AS (
    SELECT c.db_id, c.table_id, c.ref_table_id, c.key, c.cols, list_transform(c.cols, lambda i: d.cells[i]) AS value, count(*) AS rows
    FROM candidate c JOIN data d USING (db_id, table_id)
    WHERE len(list_filter(c.cols, lambda i: d.cells[i] IS NULL)) = 0
    GROUP BY ALL),
found AS (
    SELECT h.db_id, h.table_id, h.ref_table_id, h.key, h.cols, sum(h.rows)::BIGINT AS rows,
           coalesce(sum(h.rows) FILTER (p.value IS NULL), 0)::BIGINT AS orphans, count(p.value) AS parents
    FROM held h LEFT JOIN parent p ON p.db_id = h.db_id AND p.ref_table_id = h.ref_table_id AND p.value = h.value
    GROUP BY ALL HAVING 100 * orphans <= 5 * sum(h.rows)),
pair AS (
    SELECT f.db_id, f.foreign_table_id AS table_id, f.primary_table_id AS ref_table_id,
           list(list_position(n.names, cc.column_name) ORDER BY p.sequence) AS cols
    FROM sysfkey f
    JOIN sysidxcol c ON c.db_id = f.db_id AND c.table_id = f.foreign_table_id AND c.index_id = f.foreign_index_id
    JOIN sysidxcol p ON p.db_id = f.db_id AND p.table_id = f.primary_table_id AND p.index_id = f.primary_index_id AND p.sequence = c.sequence
    JOIN systabcol cc ON cc.db_id = c.db_id AND cc.table_id = c.table_id AND cc.column_id = c.column_id
    JOIN names n ON n.db_id = c.db_id AND n.table_id = c.table_id
    GROUP BY f.db_id, f.foreign_table_id, f.foreign_index_id, f.primary_table_id)
SELECT f.db_id, f.table_id, t.table_name, list_transform(f.cols, lambda i: n.names[i]) AS columns, f.ref_table_id, r.table_name AS ref_table,
       list_transform(f.key, lambda i: rn.names[i]) AS ref_columns, f.rows, f.orphans, f.parents,
       (f.db_id, f.table_id, f.ref_table_id, f.cols) IN (SELECT (db_id, table_id, ref_table_id, cols) FROM pair) AS declared
FROM found f
JOIN systab t ON t.db_id = f.db_id AND t.table_id = f.table_id JOIN names n ON n.db_id = f.db_id AND n.table_id = f.table_id
JOIN systab r ON r.db_id = f.db_id AND r.table_id = f.ref_table_id JOIN names rn ON rn.db_id = f.db_id AND rn.table_id = f.ref_table_id
