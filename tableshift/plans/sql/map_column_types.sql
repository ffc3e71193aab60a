-- Logical, target and Spark type of every known-type column of owned base tables.
WITH tabs AS (
    SELECT t.db_id, t.table_name, t.table_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
), cols AS (
    SELECT c.db_id, t.table_name, c.column_name, d.domain_name AS source_type, c.width, c.scale
    FROM systabcol c
    JOIN tabs t ON t.db_id = c.db_id AND t.table_id = c.table_id
    JOIN sysdomain d ON d.db_id = c.db_id AND d.domain_id = c.domain_id
), typed AS (
    SELECT *, CASE source_type
        WHEN 'bit' THEN 'BIT' WHEN 'tinyint' THEN 'TINYINT' WHEN 'smallint' THEN 'SMALLINT'
        WHEN 'integer' THEN 'INTEGER' WHEN 'bigint' THEN 'BIGINT'
        WHEN 'unsigned smallint' THEN 'UNSIGNED_SMALLINT' WHEN 'unsigned int' THEN 'UNSIGNED_INT'
        WHEN 'numeric' THEN 'NUMERIC' WHEN 'decimal' THEN 'DECIMAL' WHEN 'double' THEN 'DOUBLE'
        WHEN 'float' THEN 'FLOAT' WHEN 'char' THEN 'CHAR' WHEN 'varchar' THEN 'VARCHAR'
        WHEN 'long varchar' THEN 'LONG_VARCHAR' WHEN 'xml' THEN 'XML' WHEN 'binary' THEN 'BINARY'
        WHEN 'long binary' THEN 'LONG_BINARY' WHEN 'date' THEN 'DATE' WHEN 'timestamp' THEN 'TIMESTAMP'
        WHEN 'datetime' THEN 'DATETIME' END AS logical_type
    FROM cols
)
SELECT db_id, table_name, column_name, source_type, logical_type,
       CASE logical_type
           WHEN 'BIT' THEN 'BOOLEAN' WHEN 'TINYINT' THEN 'SMALLINT' WHEN 'SMALLINT' THEN 'SMALLINT'
           WHEN 'INTEGER' THEN 'INTEGER' WHEN 'BIGINT' THEN 'BIGINT'
           WHEN 'UNSIGNED_SMALLINT' THEN 'NUMERIC(5)' WHEN 'UNSIGNED_INT' THEN 'NUMERIC(10)'
           WHEN 'NUMERIC' THEN 'NUMERIC(' || width || ',' || scale || ')'
           WHEN 'DECIMAL' THEN 'DECIMAL(' || width || ',' || scale || ')'
           WHEN 'DOUBLE' THEN 'DOUBLE PRECISION' WHEN 'FLOAT' THEN 'DOUBLE PRECISION'
           WHEN 'CHAR' THEN coalesce('VARCHAR(' || width || ')', 'VARCHAR')
           WHEN 'VARCHAR' THEN coalesce('VARCHAR(' || width || ')', 'VARCHAR')
           WHEN 'LONG_VARCHAR' THEN 'text' WHEN 'XML' THEN 'XML'
           WHEN 'BINARY' THEN 'BYTEA' WHEN 'LONG_BINARY' THEN 'BYTEA'
           WHEN 'DATE' THEN 'DATE' WHEN 'TIMESTAMP' THEN 'TIMESTAMP' WHEN 'DATETIME' THEN 'TIMESTAMP' END AS target_type,
       CASE logical_type
           WHEN 'BIT' THEN 'boolean' WHEN 'TINYINT' THEN 'smallint' WHEN 'SMALLINT' THEN 'smallint'
           WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
           WHEN 'UNSIGNED_SMALLINT' THEN 'decimal(5,0)' WHEN 'UNSIGNED_INT' THEN 'decimal(10,0)'
           WHEN 'NUMERIC' THEN 'decimal(' || width || ',' || scale || ')'
           WHEN 'DECIMAL' THEN 'decimal(' || width || ',' || scale || ')'
           WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'double'
           WHEN 'CHAR' THEN 'string' WHEN 'VARCHAR' THEN 'string' WHEN 'LONG_VARCHAR' THEN 'string'
           WHEN 'XML' THEN 'string' WHEN 'BINARY' THEN 'binary' WHEN 'LONG_BINARY' THEN 'binary'
           WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATETIME' THEN 'timestamp_ntz' END
           AS spark_type,
       logical_type IS NOT NULL AS supported
FROM typed
