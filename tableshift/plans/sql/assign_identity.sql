-- Visit with NULL ids filled from the safe next identity, in order of the other columns.
WITH start AS (
    SELECT greatest(coalesce(max(c.max_identity) + 1, 1), coalesce((SELECT max(id) + 1 FROM visit), 1)) AS s
    FROM systabcol c JOIN systab t ON t.db_id = c.db_id AND t.table_id = c.table_id
    WHERE c.db_id = 1 AND t.table_name = 'visit' AND c.column_name = 'id'
)
SELECT coalesce(id, (SELECT s FROM start) - 1 + row_number() OVER (PARTITION BY id IS NULL ORDER BY site NULLS FIRST, num NULLS FIRST, staff_id NULLS FIRST, seen NULLS FIRST, admitted NULLS FIRST, fee NULLS FIRST, status NULLS FIRST, memo NULLS FIRST, photo NULLS FIRST, modified NULLS FIRST)) AS id,
       site, num, staff_id, seen, admitted, fee, status, memo, photo, modified
FROM visit
