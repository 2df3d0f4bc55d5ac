-- The nine tables and their distance from the anchor.
SELECT * FROM (VALUES
    ('DSET', 0), ('DSETREKV', 1), ('DSETREKVLPRP', 2), ('DSETREKVMATE', 2),
    ('DSETREKVMATELPRP', 3), ('DSETREKVMATEDIAG', 3), ('DSETREKVMATEMAKR', 3),
    ('DSETREKVMATEMIKR', 3), ('DSETREKVMATEKONK', 3)
) AS listed (table_name, level)
