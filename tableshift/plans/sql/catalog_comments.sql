-- Remarks on owned base tables, their columns and their secondary indexes.
WITH tabs AS (
    SELECT t.db_id, t.table_name, t.table_id, t.object_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
)
SELECT t.db_id, t.table_name, 'table' AS kind, CAST(NULL AS VARCHAR) AS object_name, r.remarks AS comment
FROM tabs t JOIN sysremark r ON r.db_id = t.db_id AND r.object_id = t.object_id
UNION ALL
SELECT t.db_id, t.table_name, 'column', c.column_name, r.remarks
FROM tabs t
JOIN systabcol c ON c.db_id = t.db_id AND c.table_id = t.table_id
JOIN sysremark r ON r.db_id = c.db_id AND r.object_id = c.object_id
UNION ALL
SELECT t.db_id, t.table_name, 'index', x.index_name, r.remarks
FROM tabs t
JOIN sysidx x ON x.db_id = t.db_id AND x.table_id = t.table_id AND x.index_category = 3
JOIN sysremark r ON r.db_id = x.db_id AND r.object_id = x.object_id
