-- Per owned base table of database 1: exported when its data is present (ward, staff,
-- visit), rows written, and the number of columns whose type cannot be migrated.
WITH tabs AS (
    SELECT t.db_id, t.table_name, t.table_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba') AND t.db_id = 1
), counts AS (
    SELECT 'ward' AS table_name, count(*) AS rows FROM ward
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'visit', count(*) FROM visit
), bad AS (
    SELECT t.table_name, count(*) AS unsupported
    FROM systabcol c
    JOIN tabs t ON t.db_id = c.db_id AND t.table_id = c.table_id
    JOIN sysdomain d ON d.db_id = c.db_id AND d.domain_id = c.domain_id
    WHERE d.domain_name NOT IN (
        'bit', 'tinyint', 'smallint', 'integer', 'bigint', 'unsigned smallint', 'unsigned int', 'numeric',
        'decimal', 'double', 'float', 'char', 'varchar', 'long varchar', 'xml', 'binary', 'long binary',
        'date', 'timestamp', 'datetime')
    GROUP BY t.table_name
)
SELECT t.table_name, c.rows IS NOT NULL AND c.rows > 0 AS exported,
       CASE WHEN c.rows > 0 THEN c.rows END AS rows, coalesce(b.unsupported, 0) AS unsupported
FROM tabs t
LEFT JOIN counts c ON c.table_name = t.table_name
LEFT JOIN bad b ON b.table_name = t.table_name
