-- Sequence state of the identity columns of the clinic data tables.
WITH decl AS (
    SELECT t.table_name, c.column_name, CAST(coalesce(c.max_identity + 1, 1) AS BIGINT) AS declared_next
    FROM systabcol c
    JOIN systab t ON t.db_id = c.db_id AND t.table_id = c.table_id
    JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE c.db_id = 1 AND t.table_type = 1 AND u.user_name = 'dba' AND lower(c."default") = 'autoincrement'
      AND t.table_name IN ('ward', 'staff', 'visit')
), obs AS (
    SELECT 'staff' AS table_name, 'id' AS column_name, max(id) AS observed_max FROM staff
    UNION ALL SELECT 'visit', 'id', max(id) FROM visit
)
SELECT d.table_name, d.column_name, 'SEQ_' || d.table_name || '__' || d.column_name AS sequence_name,
       d.declared_next, o.observed_max,
       CASE WHEN o.observed_max IS NULL THEN d.declared_next
            ELSE greatest(d.declared_next, o.observed_max + 1) END AS safe_next
FROM decl d JOIN obs o ON o.table_name = d.table_name AND o.column_name = d.column_name
