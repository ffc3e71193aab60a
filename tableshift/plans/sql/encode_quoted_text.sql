-- Visit in the quoted JDBC-export dialect with NULL token \N.
SELECT concat_ws(',',
    coalesce(CAST(id AS VARCHAR), '\N'), coalesce(CAST(site AS VARCHAR), '\N'),
    coalesce(CAST(num AS VARCHAR), '\N'), coalesce(CAST(staff_id AS VARCHAR), '\N'),
    coalesce(CAST(seen AS VARCHAR), '\N'), coalesce(strftime(admitted, '%Y-%m-%d %H:%M:%S.%f'), '\N'),
    coalesce(CAST(fee AS VARCHAR), '\N'),
    coalesce('"' || replace(replace(replace(replace(replace(replace(status, '\', '\\'), chr(0), ''), '"', '\"'), chr(10), '\n'), ',', '\,'), chr(13), '\r') || '"', '\N'),
    coalesce('"' || replace(replace(replace(replace(replace(replace(memo, '\', '\\'), chr(0), ''), '"', '\"'), chr(10), '\n'), ',', '\,'), chr(13), '\r') || '"', '\N'),
    coalesce('x' || lower(hex(photo)), '\N'),
    coalesce(strftime(modified, '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS line
FROM visit
