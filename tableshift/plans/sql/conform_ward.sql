-- Ward rows whose name exceeds varchar(40).
SELECT *, ['name:width'] AS reasons FROM ward WHERE length(name) > 40
