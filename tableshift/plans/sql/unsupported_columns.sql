-- Columns of owned base tables whose type has no target mapping or no domain row.
WITH tabs AS (
    SELECT t.db_id, t.table_name, t.table_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
), pk AS (
    SELECT DISTINCT db_id, table_id, column_id FROM sysidxcol WHERE index_id = 0
)
SELECT c.db_id, t.table_name, c.column_name, d.domain_name AS source_type,
       upper(c.nulls) = 'Y' AS nullable, pk.column_id IS NOT NULL AS primary_key
FROM systabcol c
JOIN tabs t ON t.db_id = c.db_id AND t.table_id = c.table_id
LEFT JOIN sysdomain d ON d.db_id = c.db_id AND d.domain_id = c.domain_id
LEFT JOIN pk ON pk.db_id = c.db_id AND pk.table_id = c.table_id AND pk.column_id = c.column_id
WHERE d.domain_name IS NULL OR d.domain_name NOT IN (
    'bit', 'tinyint', 'smallint', 'integer', 'bigint', 'unsigned smallint', 'unsigned int', 'numeric',
    'decimal', 'double', 'float', 'char', 'varchar', 'long varchar', 'xml', 'binary', 'long binary',
    'date', 'timestamp', 'datetime')
