-- uses: records, read_calls, redistributed_reads
WITH files AS (
    SELECT file_path, batch_sample_id, bool_and(well_formed) AS sound,
           unnest(if(bool_and(well_formed) AND bool_or(status = 'C'), ['phylum', 'species'], ['-']))
               AS taxon_rank
    FROM records LEFT JOIN read_calls USING (record_id)
    WHERE accepted GROUP BY file_path, batch_sample_id
)
SELECT file_path, batch_sample_id AS sample_id, f.taxon_rank,
       CASE WHEN NOT sound THEN 'FAIL' WHEN taxonomy_id IS NULL THEN 'SKIP' ELSE 'OK' END AS status,
       coalesce(taxonomy_id, 0) AS taxonomy_id, new_est_reads, fraction_total_reads
FROM files f
LEFT JOIN redistributed_reads e
       ON job = 'batch' AND e.sample_id = file_path AND e.taxon_rank = f.taxon_rank
