-- Visit in the column order memo, id, fee, seen.
SELECT memo, id, fee, seen FROM visit
