-- Visit as load text: NULL marker, escapes, fixed formats and hex binary.
SELECT concat_ws(',',
    coalesce(CAST(id AS VARCHAR), '\N'), coalesce(CAST(site AS VARCHAR), '\N'),
    coalesce(CAST(num AS VARCHAR), '\N'), coalesce(CAST(staff_id AS VARCHAR), '\N'),
    coalesce(CAST(seen AS VARCHAR), '\N'), coalesce(strftime(admitted, '%Y-%m-%d %H:%M:%S.%f'), '\N'),
    coalesce(CAST(fee AS VARCHAR), '\N'),
    coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(status, '\', '\\'), chr(0), ''), '"', '\"'), chr(8), '\b'), chr(12), '\f'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), ',', '\,'), '\N'),
    coalesce(replace(replace(replace(replace(replace(replace(replace(replace(replace(memo, '\', '\\'), chr(0), ''), '"', '\"'), chr(8), '\b'), chr(12), '\f'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), ',', '\,'), '\N'),
    coalesce(CASE WHEN octet_length(photo) = 0 THEN '' ELSE '\\x' || lower(hex(photo)) END, '\N'),
    coalesce(strftime(modified, '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS line
FROM visit
