-- Part names held by more than one part.
SELECT p_name, count(*) AS rows FROM part WHERE p_name IS NOT NULL GROUP BY p_name HAVING count(*) > 1
