-- Child key values of the clinic foreign keys that match no parent key.
SELECT 'fk_visit_ward' AS fk_name, 'visit' AS table_name, [CAST(site AS BIGINT), CAST(num AS BIGINT)] AS key,
       count(*) AS rows
FROM visit v
WHERE site IS NOT NULL AND num IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ward w WHERE w.site = v.site AND w.num = v.num)
GROUP BY site, num
UNION ALL
SELECT 'fk_visit_staff', 'visit', [CAST(staff_id AS BIGINT)], count(*)
FROM visit v
WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.id = v.staff_id)
GROUP BY staff_id
UNION ALL
SELECT 'fk_staff_boss', 'staff', [CAST(boss AS BIGINT)], count(*)
FROM staff c
WHERE boss IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.id = c.boss)
GROUP BY boss
