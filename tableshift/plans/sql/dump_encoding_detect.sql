-- Dump lines that are not valid in their file's declared charset.
WITH line AS (
    SELECT b.file, b.line_no, f.db_id, f.table_id,
           CASE WHEN lower(f.encoding) = 'windows-1252' THEN 'windows-1252' ELSE 'UTF-8' END AS encoding,
           TRY(decode(b.line)) IS NOT NULL AS utf8,
           NOT regexp_matches(hex(b.line), '^(..)*(81|8D|8F|90|9D)') AS cp1252
    FROM unload_bytes b LEFT JOIN (SELECT DISTINCT file, db_id, table_id, encoding FROM unload_files) f USING (file))
SELECT file, line_no, db_id, table_id, encoding,
       CASE WHEN encoding = 'UTF-8' AND cp1252 THEN 'windows-1252' WHEN encoding <> 'UTF-8' AND utf8 THEN 'UTF-8' END AS fits
FROM line
WHERE NOT CASE encoding WHEN 'UTF-8' THEN utf8 ELSE cp1252 END
