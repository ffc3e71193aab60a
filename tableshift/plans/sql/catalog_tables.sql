-- Base tables created by the migrating owner, with their comment.
SELECT t.db_id, u.user_name AS owner, t.table_name, t.table_id, r.remarks AS comment
FROM systab t
JOIN sysuser u ON u.db_id = t.db_id AND u.user_id = t.creator
LEFT JOIN sysremark r ON r.db_id = t.db_id AND r.object_id = t.object_id
WHERE t.table_type = 1 AND u.user_name IN ('dba')
