-- Columns of owned base tables whose type is known, with key flag, identity and comment.
WITH tabs AS (
    SELECT t.db_id, u.user_name AS owner, t.table_name, t.table_id
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
), pk AS (
    SELECT DISTINCT db_id, table_id, column_id FROM sysidxcol WHERE index_id = 0
)
SELECT c.db_id, t.owner, t.table_name,
       CAST(row_number() OVER (PARTITION BY c.db_id, c.table_id ORDER BY c.column_id) AS INTEGER) AS ordinal,
       c.column_name, d.domain_name AS source_type, c.width, c.scale,
       upper(c.nulls) = 'Y' AS nullable,
       pk.column_id IS NOT NULL AS primary_key,
       coalesce(lower(c."default") = 'autoincrement', false) AS autoinc,
       CASE WHEN lower(c."default") = 'autoincrement' THEN NULL ELSE c."default" END AS default_expr,
       CAST(coalesce(c.max_identity + 1, 1) AS BIGINT) AS next_value,
       r.remarks AS comment
FROM systabcol c
JOIN tabs t ON t.db_id = c.db_id AND t.table_id = c.table_id
JOIN sysdomain d ON d.db_id = c.db_id AND d.domain_id = c.domain_id
LEFT JOIN pk ON pk.db_id = c.db_id AND pk.table_id = c.table_id AND pk.column_id = c.column_id
LEFT JOIN sysremark r ON r.db_id = c.db_id AND r.object_id = c.object_id
