-- with: stored_rows
SELECT m.*,
       count(*) FILTER (table_name = 'DSETREKVMATELPRP') AS lprp_count,
       count(*) FILTER (table_name = 'DSETREKVMATEDIAG') AS diag_count,
       count(*) FILTER (table_name = 'DSETREKVMATEMAKR') AS makr_count,
       count(*) FILTER (table_name = 'DSETREKVMATEMIKR') AS mikr_count,
       count(*) FILTER (table_name = 'DSETREKVMATEKONK') AS konk_count
FROM materials m LEFT JOIN stored_rows ON parent_table = 'DSETREKVMATE' AND parent_id = m.mate_id
GROUP BY ALL
