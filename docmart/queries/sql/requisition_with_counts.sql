SELECT r.*,
       (SELECT count(*) FROM lab_counts c WHERE c.rekv_id = r.rekv_id AND c.mate_id IS NULL)
           AS lprp_count,
       (SELECT count(*) FROM materials m WHERE m.rekv_id = r.rekv_id) AS mate_count
FROM requisitions r
