-- Visit rows exceeding fee numeric(10,2) or status varchar(10).
SELECT *, [r FOR r IN [CASE WHEN abs(fee) >= 100000000 THEN 'fee:precision' END,
                       CASE WHEN length(status) > 10 THEN 'status:width' END] IF r IS NOT NULL] AS reasons
FROM visit
WHERE abs(fee) >= 100000000 OR length(status) > 10
