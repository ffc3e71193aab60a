-- Staff rows whose name exceeds varchar(60) or login exceeds char(8).
SELECT *, [r FOR r IN [CASE WHEN length(name) > 60 THEN 'name:width' END,
                       CASE WHEN length(login) > 8 THEN 'login:width' END] IF r IS NOT NULL] AS reasons
FROM staff
WHERE length(name) > 60 OR length(login) > 8
