-- Accepted charges whose patient is not among the accepted patients.
WITH patient_lines AS (
    SELECT file, line_no, line,
           regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?s)''(?:[^'']|'''')*''|[^,]*),', 1) AS f
    FROM unload_lines WHERE starts_with(file, 'unload/patient/')
), patient_fields AS (
    SELECT file, line_no, line, len(f) = 6 AS count_ok, f[1] AS r0, f[2] AS r1, f[3] AS r2, f[4] AS r3, f[5] AS r4, f[6] AS r5 FROM patient_lines
), patient_texts AS (
    SELECT file, line_no, line, count_ok,
           CASE WHEN (starts_with(r0, '''') AND ends_with(r0, '''') AND length(r0) >= 2) THEN CASE WHEN NOT contains(substr(r0, 2, length(r0) - 2), '\') AND NOT contains(substr(r0, 2, length(r0) - 2), '''') THEN substr(r0, 2, length(r0) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r0, 2, length(r0) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r0 = '' THEN NULL ELSE r0 END AS t0,
           starts_with(r0, '''') AND (NOT (starts_with(r0, '''') AND ends_with(r0, '''') AND length(r0) >= 2) OR contains(replace(substr(r0, 2, length(r0) - 2), '''''', ''), '''')) AS bq0,
           CASE WHEN (starts_with(r1, '''') AND ends_with(r1, '''') AND length(r1) >= 2) THEN CASE WHEN NOT contains(substr(r1, 2, length(r1) - 2), '\') AND NOT contains(substr(r1, 2, length(r1) - 2), '''') THEN substr(r1, 2, length(r1) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r1, 2, length(r1) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r1 = '' THEN NULL ELSE r1 END AS t1,
           starts_with(r1, '''') AND (NOT (starts_with(r1, '''') AND ends_with(r1, '''') AND length(r1) >= 2) OR contains(replace(substr(r1, 2, length(r1) - 2), '''''', ''), '''')) AS bq1,
           CASE WHEN (starts_with(r2, '''') AND ends_with(r2, '''') AND length(r2) >= 2) THEN CASE WHEN NOT contains(substr(r2, 2, length(r2) - 2), '\') AND NOT contains(substr(r2, 2, length(r2) - 2), '''') THEN substr(r2, 2, length(r2) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r2, 2, length(r2) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r2 = '' THEN NULL ELSE r2 END AS t2,
           starts_with(r2, '''') AND (NOT (starts_with(r2, '''') AND ends_with(r2, '''') AND length(r2) >= 2) OR contains(replace(substr(r2, 2, length(r2) - 2), '''''', ''), '''')) AS bq2,
           CASE WHEN (starts_with(r3, '''') AND ends_with(r3, '''') AND length(r3) >= 2) THEN CASE WHEN NOT contains(substr(r3, 2, length(r3) - 2), '\') AND NOT contains(substr(r3, 2, length(r3) - 2), '''') THEN substr(r3, 2, length(r3) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r3, 2, length(r3) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r3 = '' THEN NULL ELSE r3 END AS t3,
           starts_with(r3, '''') AND (NOT (starts_with(r3, '''') AND ends_with(r3, '''') AND length(r3) >= 2) OR contains(replace(substr(r3, 2, length(r3) - 2), '''''', ''), '''')) AS bq3,
           CASE WHEN (starts_with(r4, '''') AND ends_with(r4, '''') AND length(r4) >= 2) THEN CASE WHEN NOT contains(substr(r4, 2, length(r4) - 2), '\') AND NOT contains(substr(r4, 2, length(r4) - 2), '''') THEN substr(r4, 2, length(r4) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r4, 2, length(r4) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r4 = '' THEN NULL ELSE r4 END AS t4,
           starts_with(r4, '''') AND (NOT (starts_with(r4, '''') AND ends_with(r4, '''') AND length(r4) >= 2) OR contains(replace(substr(r4, 2, length(r4) - 2), '''''', ''), '''')) AS bq4,
           CASE WHEN (starts_with(r5, '''') AND ends_with(r5, '''') AND length(r5) >= 2) THEN CASE WHEN NOT contains(substr(r5, 2, length(r5) - 2), '\') AND NOT contains(substr(r5, 2, length(r5) - 2), '''') THEN substr(r5, 2, length(r5) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r5, 2, length(r5) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r5 = '' THEN NULL ELSE r5 END AS t5,
           starts_with(r5, '''') AND (NOT (starts_with(r5, '''') AND ends_with(r5, '''') AND length(r5) >= 2) OR contains(replace(substr(r5, 2, length(r5) - 2), '''''', ''), '''')) AS bq5
    FROM patient_fields
), patient AS (
    SELECT file, line_no, line,
           CASE WHEN NOT count_ok THEN ['field_count']
                ELSE [x FOR x IN [CASE WHEN bq0 THEN 'id:cast' WHEN (CASE WHEN t0 IS NULL THEN NULL WHEN NOT regexp_full_match(t0, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t0) AS BIGINT) IS NULL THEN 'precision' END) IS NOT NULL THEN 'id:' || (CASE WHEN t0 IS NULL THEN NULL WHEN NOT regexp_full_match(t0, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t0) AS BIGINT) IS NULL THEN 'precision' END) END, CASE WHEN bq1 THEN 'name:cast' WHEN (CASE WHEN length(t1) > 40 THEN 'width' END) IS NOT NULL THEN 'name:' || (CASE WHEN length(t1) > 40 THEN 'width' END) END, CASE WHEN bq2 THEN 'born:cast' WHEN (CASE WHEN t2 IS NULL THEN NULL WHEN NOT regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(t2 AS DATE) IS NULL THEN 'cast' END) IS NOT NULL THEN 'born:' || (CASE WHEN t2 IS NULL THEN NULL WHEN NOT regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(t2 AS DATE) IS NULL THEN 'cast' END) END, CASE WHEN bq3 THEN 'balance:cast' WHEN (CASE WHEN t3 IS NULL THEN NULL WHEN NOT regexp_full_match(t3, '\s*-?[0-9]+(\.[0-9]+)?\s*') THEN 'cast' WHEN TRY_CAST(trim(t3) AS DECIMAL(9,2)) IS NULL THEN 'precision' END) IS NOT NULL THEN 'balance:' || (CASE WHEN t3 IS NULL THEN NULL WHEN NOT regexp_full_match(t3, '\s*-?[0-9]+(\.[0-9]+)?\s*') THEN 'cast' WHEN TRY_CAST(trim(t3) AS DECIMAL(9,2)) IS NULL THEN 'precision' END) END, CASE WHEN bq4 THEN 'photo:cast' WHEN (CASE WHEN t4 IS NULL THEN NULL WHEN regexp_full_match(t4, '0x([0-9A-Fa-f]{2})*') THEN NULL ELSE 'cast' END) IS NOT NULL THEN 'photo:' || (CASE WHEN t4 IS NULL THEN NULL WHEN regexp_full_match(t4, '0x([0-9A-Fa-f]{2})*') THEN NULL ELSE 'cast' END) END, CASE WHEN bq5 THEN 'remark:cast' WHEN (CAST(NULL AS VARCHAR)) IS NOT NULL THEN 'remark:' || (CAST(NULL AS VARCHAR)) END] IF x IS NOT NULL] END AS reasons,
           TRY_CAST(trim(t0) AS BIGINT) AS id, t1 AS name, TRY_CAST(t2 AS DATE) AS born, TRY_CAST(trim(t3) AS DECIMAL(9,2)) AS balance, unhex(substr(t4, 3)) AS photo, t5 AS remark
    FROM patient_texts
),
charge_lines AS (
    SELECT file, line_no, line,
           regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?s)''(?:[^'']|'''')*''|[^,]*),', 1) AS f
    FROM unload_lines WHERE starts_with(file, 'unload/charge/')
), charge_fields AS (
    SELECT file, line_no, line, len(f) = 6 AS count_ok, f[1] AS r0, f[2] AS r1, f[3] AS r2, f[4] AS r3, f[5] AS r4, f[6] AS r5 FROM charge_lines
), charge_texts AS (
    SELECT file, line_no, line, count_ok,
           CASE WHEN (starts_with(r0, '''') AND ends_with(r0, '''') AND length(r0) >= 2) THEN CASE WHEN NOT contains(substr(r0, 2, length(r0) - 2), '\') AND NOT contains(substr(r0, 2, length(r0) - 2), '''') THEN substr(r0, 2, length(r0) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r0, 2, length(r0) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r0 = '' THEN NULL ELSE r0 END AS t0,
           starts_with(r0, '''') AND (NOT (starts_with(r0, '''') AND ends_with(r0, '''') AND length(r0) >= 2) OR contains(replace(substr(r0, 2, length(r0) - 2), '''''', ''), '''')) AS bq0,
           CASE WHEN (starts_with(r1, '''') AND ends_with(r1, '''') AND length(r1) >= 2) THEN CASE WHEN NOT contains(substr(r1, 2, length(r1) - 2), '\') AND NOT contains(substr(r1, 2, length(r1) - 2), '''') THEN substr(r1, 2, length(r1) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r1, 2, length(r1) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r1 = '' THEN NULL ELSE r1 END AS t1,
           starts_with(r1, '''') AND (NOT (starts_with(r1, '''') AND ends_with(r1, '''') AND length(r1) >= 2) OR contains(replace(substr(r1, 2, length(r1) - 2), '''''', ''), '''')) AS bq1,
           CASE WHEN (starts_with(r2, '''') AND ends_with(r2, '''') AND length(r2) >= 2) THEN CASE WHEN NOT contains(substr(r2, 2, length(r2) - 2), '\') AND NOT contains(substr(r2, 2, length(r2) - 2), '''') THEN substr(r2, 2, length(r2) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r2, 2, length(r2) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r2 = '' THEN NULL ELSE r2 END AS t2,
           starts_with(r2, '''') AND (NOT (starts_with(r2, '''') AND ends_with(r2, '''') AND length(r2) >= 2) OR contains(replace(substr(r2, 2, length(r2) - 2), '''''', ''), '''')) AS bq2,
           CASE WHEN (starts_with(r3, '''') AND ends_with(r3, '''') AND length(r3) >= 2) THEN CASE WHEN NOT contains(substr(r3, 2, length(r3) - 2), '\') AND NOT contains(substr(r3, 2, length(r3) - 2), '''') THEN substr(r3, 2, length(r3) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r3, 2, length(r3) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r3 = '' THEN NULL ELSE r3 END AS t3,
           starts_with(r3, '''') AND (NOT (starts_with(r3, '''') AND ends_with(r3, '''') AND length(r3) >= 2) OR contains(replace(substr(r3, 2, length(r3) - 2), '''''', ''), '''')) AS bq3,
           CASE WHEN (starts_with(r4, '''') AND ends_with(r4, '''') AND length(r4) >= 2) THEN CASE WHEN NOT contains(substr(r4, 2, length(r4) - 2), '\') AND NOT contains(substr(r4, 2, length(r4) - 2), '''') THEN substr(r4, 2, length(r4) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r4, 2, length(r4) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r4 = '' THEN NULL ELSE r4 END AS t4,
           starts_with(r4, '''') AND (NOT (starts_with(r4, '''') AND ends_with(r4, '''') AND length(r4) >= 2) OR contains(replace(substr(r4, 2, length(r4) - 2), '''''', ''), '''')) AS bq4,
           CASE WHEN (starts_with(r5, '''') AND ends_with(r5, '''') AND length(r5) >= 2) THEN CASE WHEN NOT contains(substr(r5, 2, length(r5) - 2), '\') AND NOT contains(substr(r5, 2, length(r5) - 2), '''') THEN substr(r5, 2, length(r5) - 2) ELSE array_to_string(list_transform(regexp_extract_all(substr(r5, 2, length(r5) - 2), '(?s)\\x[0-9A-Fa-f]{2}|\\.|''''|[^\\'']+|[\\'']'), lambda t: CASE WHEN t = '''''' THEN '''' WHEN t = '\\' THEN '\' WHEN t = '\n' THEN chr(10) WHEN t = '\r' THEN chr(13) WHEN length(t) = 4 AND starts_with(t, '\x') THEN translate(chr(CAST(('0x' || substr(t, 3, 2)) AS INTEGER)), chr(128) || chr(130) || chr(131) || chr(132) || chr(133) || chr(134) || chr(135) || chr(136) || chr(137) || chr(138) || chr(139) || chr(140) || chr(142) || chr(145) || chr(146) || chr(147) || chr(148) || chr(149) || chr(150) || chr(151) || chr(152) || chr(153) || chr(154) || chr(155) || chr(156) || chr(158) || chr(159), '€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ') ELSE t END), '') END WHEN r5 = '' THEN NULL ELSE r5 END AS t5,
           starts_with(r5, '''') AND (NOT (starts_with(r5, '''') AND ends_with(r5, '''') AND length(r5) >= 2) OR contains(replace(substr(r5, 2, length(r5) - 2), '''''', ''), '''')) AS bq5
    FROM charge_fields
), charge AS (
    SELECT file, line_no, line,
           CASE WHEN NOT count_ok THEN ['field_count']
                ELSE [x FOR x IN [CASE WHEN bq0 THEN 'id:cast' WHEN (CASE WHEN t0 IS NULL THEN NULL WHEN NOT regexp_full_match(t0, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t0) AS BIGINT) IS NULL THEN 'precision' END) IS NOT NULL THEN 'id:' || (CASE WHEN t0 IS NULL THEN NULL WHEN NOT regexp_full_match(t0, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t0) AS BIGINT) IS NULL THEN 'precision' END) END, CASE WHEN bq1 THEN 'patient_id:cast' WHEN (CASE WHEN t1 IS NULL THEN NULL WHEN NOT regexp_full_match(t1, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t1) AS BIGINT) IS NULL THEN 'precision' END) IS NOT NULL THEN 'patient_id:' || (CASE WHEN t1 IS NULL THEN NULL WHEN NOT regexp_full_match(t1, '\s*-?[0-9]+\s*') THEN 'cast' WHEN TRY_CAST(trim(t1) AS BIGINT) IS NULL THEN 'precision' END) END, CASE WHEN bq2 THEN 'code:cast' WHEN (CASE WHEN length(t2) > 6 THEN 'width' END) IS NOT NULL THEN 'code:' || (CASE WHEN length(t2) > 6 THEN 'width' END) END, CASE WHEN bq3 THEN 'amount:cast' WHEN (CASE WHEN t3 IS NULL THEN NULL WHEN NOT regexp_full_match(t3, '\s*-?[0-9]+(\.[0-9]+)?\s*') THEN 'cast' WHEN TRY_CAST(trim(t3) AS DECIMAL(12,2)) IS NULL THEN 'precision' END) IS NOT NULL THEN 'amount:' || (CASE WHEN t3 IS NULL THEN NULL WHEN NOT regexp_full_match(t3, '\s*-?[0-9]+(\.[0-9]+)?\s*') THEN 'cast' WHEN TRY_CAST(trim(t3) AS DECIMAL(12,2)) IS NULL THEN 'precision' END) END, CASE WHEN bq4 THEN 'posted:cast' WHEN (CASE WHEN t4 IS NULL THEN NULL WHEN NOT regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR TRY_CAST(t4 AS TIMESTAMP) IS NULL THEN 'cast' END) IS NOT NULL THEN 'posted:' || (CASE WHEN t4 IS NULL THEN NULL WHEN NOT regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR TRY_CAST(t4 AS TIMESTAMP) IS NULL THEN 'cast' END) END, CASE WHEN bq5 THEN 'slot:cast' WHEN (CAST(NULL AS VARCHAR)) IS NOT NULL THEN 'slot:' || (CAST(NULL AS VARCHAR)) END] IF x IS NOT NULL] END AS reasons,
           TRY_CAST(trim(t0) AS BIGINT) AS id, TRY_CAST(trim(t1) AS BIGINT) AS patient_id, t2 AS code, TRY_CAST(trim(t3) AS DECIMAL(12,2)) AS amount, TRY_CAST(t4 AS TIMESTAMP) AS posted, t5 AS slot
    FROM charge_texts
)
SELECT file, line_no, id, patient_id FROM charge c
WHERE len(reasons) = 0 AND patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient p WHERE len(p.reasons) = 0 AND p.id = c.patient_id)
