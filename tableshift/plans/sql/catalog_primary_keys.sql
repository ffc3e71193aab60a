-- Primary key of each owned base table as one ordered column list.
WITH tabs AS (
    SELECT t.db_id, u.user_name AS owner, t.table_name, t.table_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
)
SELECT t.db_id, t.owner, t.table_name, list(c.column_name ORDER BY i.sequence) AS key_columns
FROM tabs t
JOIN sysidxcol i ON i.db_id = t.db_id AND i.table_id = t.table_id AND i.index_id = 0
JOIN systabcol c ON c.db_id = i.db_id AND c.table_id = i.table_id AND c.column_id = i.column_id
GROUP BY t.db_id, t.owner, t.table_name
