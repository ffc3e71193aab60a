-- Position of each visit in the layout of ix_visit_seen (seen descending, id ascending).
SELECT seen, id, row_number() OVER (ORDER BY seen DESC NULLS FIRST, id ASC NULLS LAST) AS rank FROM visit
