-- Load level of each owned base table: 0 without parents, else one more than its
-- deepest parent; tables on or below a cycle of several tables get NULL.
WITH RECURSIVE nodes AS (
    SELECT t.db_id, t.table_name
    FROM systab t JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
    WHERE t.table_type = 1 AND u.user_name IN ('dba')
), cols AS (
    SELECT i.db_id, i.table_id, i.index_id
    FROM sysidxcol i
    JOIN systabcol c ON c.db_id = i.db_id AND c.table_id = i.table_id AND c.column_id = i.column_id
    GROUP BY i.db_id, i.table_id, i.index_id
), fks AS (
    SELECT f.db_id, pt.table_name AS parent, ct.table_name AS child
    FROM sysfkey f
    JOIN sysidx ci ON ci.db_id = f.db_id AND ci.table_id = f.foreign_table_id AND ci.index_id = f.foreign_index_id
    JOIN systab pt ON pt.db_id = f.db_id AND pt.table_id = f.primary_table_id
    JOIN sysuser u ON u.db_id = pt.db_id AND u.user_id = pt.creator
    JOIN systab ct ON ct.db_id = f.db_id AND ct.table_id = f.foreign_table_id
    JOIN cols cc ON cc.db_id = f.db_id AND cc.table_id = f.foreign_table_id AND cc.index_id = f.foreign_index_id
    JOIN cols pc ON pc.db_id = f.db_id AND pc.table_id = f.primary_table_id AND pc.index_id = f.primary_index_id
    WHERE ci.index_category = 2 AND u.user_name IN ('dba')
), edges AS (
    SELECT DISTINCT e.db_id, e.parent, e.child
    FROM fks e
    JOIN nodes p ON p.db_id = e.db_id AND p.table_name = e.parent
    JOIN nodes c ON c.db_id = e.db_id AND c.table_name = e.child
    WHERE e.parent <> e.child
), reach(db_id, src, dst) AS (
    SELECT db_id, parent, child FROM edges
    UNION
    SELECT r.db_id, r.src, e.child FROM reach r JOIN edges e ON e.db_id = r.db_id AND e.parent = r.dst
), blocked AS (
    SELECT DISTINCT db_id, src AS t FROM reach WHERE src = dst
    UNION
    SELECT r.db_id, r.dst FROM reach r JOIN reach c ON c.db_id = r.db_id AND c.src = c.dst AND c.src = r.src
), depth(db_id, node, d) AS (
    SELECT n.db_id, n.table_name, 0
    FROM nodes n
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.db_id = n.db_id AND e.child = n.table_name)
    UNION
    SELECT e.db_id, e.child, d.d + 1
    FROM depth d JOIN edges e ON e.db_id = d.db_id AND e.parent = d.node
    WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.db_id = e.db_id AND b.t = e.child)
)
SELECT n.db_id, n.table_name,
       CASE WHEN max(b.t) IS NULL THEN CAST(max(d.d) AS INTEGER) END AS level
FROM nodes n
LEFT JOIN depth d ON d.db_id = n.db_id AND d.node = n.table_name
LEFT JOIN blocked b ON b.db_id = n.db_id AND b.t = n.table_name
GROUP BY n.db_id, n.table_name
