-- Secondary indexes of tables created by the migrating owner.
SELECT x.db_id, u.user_name AS owner, t.table_name, x.index_name, x."unique" = 2 AS is_unique,
       list({'name': c.column_name, 'desc': i."order" = 'D'} ORDER BY i.sequence) AS columns,
       any_value(r.remarks) AS comment
FROM sysidx x
JOIN systab t ON t.db_id = x.db_id AND t.table_id = x.table_id
JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
JOIN sysidxcol i ON i.db_id = x.db_id AND i.table_id = x.table_id AND i.index_id = x.index_id
JOIN systabcol c ON c.db_id = i.db_id AND c.table_id = i.table_id AND c.column_id = i.column_id
LEFT JOIN sysremark r ON r.db_id = x.db_id AND r.object_id = x.object_id
WHERE x.index_category = 3 AND u.user_name IN ('dba')
GROUP BY x.db_id, u.user_name, t.table_name, x.index_name, x."unique", x.table_id, x.index_id
