-- Visit as read back from its load text: equal to visit except that NUL is gone.
SELECT id, site, num, staff_id, seen, admitted, fee, replace(status, chr(0), '') AS status,
       replace(memo, chr(0), '') AS memo, photo, modified
FROM visit
