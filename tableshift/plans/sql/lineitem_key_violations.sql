-- Repeated or NULL values of the line-item key (order, line number).
SELECT [CAST(l_orderkey AS BIGINT), CAST(l_linenumber AS BIGINT)] AS key,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null' ELSE 'duplicate' END AS reason,
       count(*) AS rows
FROM lineitem GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_orderkey IS NULL OR l_linenumber IS NULL
