-- Rows written per allow-listed table (nation, region, supplier; part is not listed).
SELECT 'nation' AS table_name, count(*) AS rows FROM nation
UNION ALL SELECT 'region', count(*) FROM region
UNION ALL SELECT 'supplier', count(*) FROM supplier
