-- Foreign keys with child columns paired in order to the parent key columns.
WITH cols AS (
    SELECT i.db_id, i.table_id, i.index_id, list(c.column_name ORDER BY i.sequence) AS names
    FROM sysidxcol i
    JOIN systabcol c ON c.db_id = i.db_id AND c.table_id = i.table_id AND c.column_id = i.column_id
    GROUP BY i.db_id, i.table_id, i.index_id
)
SELECT f.db_id, u.user_name AS owner, ci.index_name AS fk_name, ct.table_name, cc.names AS columns,
       pt.table_name AS ref_table, pc.names AS ref_columns, 'NO_ACTION' AS on_update, 'NO_ACTION' AS on_delete
FROM sysfkey f
JOIN sysidx ci ON ci.db_id = f.db_id AND ci.table_id = f.foreign_table_id AND ci.index_id = f.foreign_index_id
JOIN systab pt ON pt.db_id = f.db_id AND pt.table_id = f.primary_table_id
JOIN sysuser u ON u.db_id = pt.db_id AND u.user_id = pt.creator
JOIN systab ct ON ct.db_id = f.db_id AND ct.table_id = f.foreign_table_id
JOIN cols cc ON cc.db_id = f.db_id AND cc.table_id = f.foreign_table_id AND cc.index_id = f.foreign_index_id
JOIN cols pc ON pc.db_id = f.db_id AND pc.table_id = f.primary_table_id AND pc.index_id = f.primary_index_id
WHERE ci.index_category = 2 AND u.user_name IN ('dba')
