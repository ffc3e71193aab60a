-- Catalog rows that point at missing objects.
SELECT db_id, 'systab.creator->sysuser' AS "check", CAST(creator AS VARCHAR) AS ref, count(*) AS rows
FROM systab t WHERE NOT EXISTS (SELECT 1 FROM sysuser u WHERE u.db_id = t.db_id AND u.user_id = t.creator)
GROUP BY db_id, creator
UNION ALL
SELECT db_id, 'systabcol.table_id->systab', CAST(table_id AS VARCHAR), count(*)
FROM systabcol c WHERE NOT EXISTS (SELECT 1 FROM systab t WHERE t.db_id = c.db_id AND t.table_id = c.table_id)
GROUP BY db_id, table_id
UNION ALL
SELECT db_id, 'systabcol.domain_id->sysdomain', CAST(domain_id AS VARCHAR), count(*)
FROM systabcol c WHERE NOT EXISTS (SELECT 1 FROM sysdomain d WHERE d.db_id = c.db_id AND d.domain_id = c.domain_id)
GROUP BY db_id, domain_id
UNION ALL
SELECT db_id, 'sysidx.table_id->systab', CAST(table_id AS VARCHAR), count(*)
FROM sysidx x WHERE NOT EXISTS (SELECT 1 FROM systab t WHERE t.db_id = x.db_id AND t.table_id = x.table_id)
GROUP BY db_id, table_id
UNION ALL
SELECT db_id, 'sysidxcol.index_id->sysidx', table_id || ':' || index_id, count(*)
FROM sysidxcol i WHERE NOT EXISTS (SELECT 1 FROM sysidx x WHERE x.db_id = i.db_id AND x.table_id = i.table_id
                                                          AND x.index_id = i.index_id)
GROUP BY db_id, table_id, index_id
UNION ALL
SELECT db_id, 'sysidxcol.column_id->systabcol', table_id || ':' || column_id, count(*)
FROM sysidxcol i WHERE NOT EXISTS (SELECT 1 FROM systabcol c WHERE c.db_id = i.db_id AND c.table_id = i.table_id
                                                             AND c.column_id = i.column_id)
GROUP BY db_id, table_id, column_id
UNION ALL
SELECT db_id, 'sysfkey.foreign_table_id->systab', CAST(foreign_table_id AS VARCHAR), count(*)
FROM sysfkey f WHERE NOT EXISTS (SELECT 1 FROM systab t WHERE t.db_id = f.db_id AND t.table_id = f.foreign_table_id)
GROUP BY db_id, foreign_table_id
UNION ALL
SELECT db_id, 'sysfkey.primary_table_id->systab', CAST(primary_table_id AS VARCHAR), count(*)
FROM sysfkey f WHERE NOT EXISTS (SELECT 1 FROM systab t WHERE t.db_id = f.db_id AND t.table_id = f.primary_table_id)
GROUP BY db_id, primary_table_id
UNION ALL
SELECT db_id, 'sysfkey.foreign_index_id->sysidx', foreign_table_id || ':' || foreign_index_id, count(*)
FROM sysfkey f WHERE NOT EXISTS (SELECT 1 FROM sysidx x WHERE x.db_id = f.db_id AND x.table_id = f.foreign_table_id
                                                        AND x.index_id = f.foreign_index_id)
GROUP BY db_id, foreign_table_id, foreign_index_id
UNION ALL
SELECT db_id, 'sysfkey.primary_index_id->sysidx', primary_table_id || ':' || primary_index_id, count(*)
FROM sysfkey f WHERE NOT EXISTS (SELECT 1 FROM sysidx x WHERE x.db_id = f.db_id AND x.table_id = f.primary_table_id
                                                        AND x.index_id = f.primary_index_id)
GROUP BY db_id, primary_table_id, primary_index_id
