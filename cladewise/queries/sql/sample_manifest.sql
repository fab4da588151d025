-- uses: records
WITH files AS (
    SELECT file_path, accepted, sample_id, batch_sample_id,
           count(*) AS n_records, count(*) FILTER (NOT well_formed) AS n_malformed
    FROM records GROUP BY ALL
)
SELECT file_path, accepted, if(accepted, sample_id, NULL) AS sample_id,
       if(accepted, batch_sample_id, NULL) AS batch_sample_id,
       if(accepted, count(*) OVER (PARTITION BY accepted, sample_id), NULL) AS files_with_id,
       n_records, n_malformed
FROM files
