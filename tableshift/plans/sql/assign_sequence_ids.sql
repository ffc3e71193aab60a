-- Visit with NULL ids taken from a sequence starting at 5000000000000000 by 5.
SELECT coalesce(id, 5000000000000000 + 5 * (row_number() OVER (PARTITION BY id IS NULL ORDER BY site NULLS FIRST, num NULLS FIRST, staff_id NULLS FIRST, seen NULLS FIRST, admitted NULLS FIRST, fee NULLS FIRST, status NULLS FIRST, memo NULLS FIRST, photo NULLS FIRST, modified NULLS FIRST) - 1)) AS id,
       site, num, staff_id, seen, admitted, fee, status, memo, photo, modified
FROM visit
