-- The reports of the workflow, of the batch job and of earlier runs, each with its settings.
-- uses: records, reads, read_calls, live_clade_counts, taxonomy_closure, first_report_lines
SELECT 'workflow' AS job, '' AS run_id, sample_id, taxid, clade_reads, direct_reads, 10 AS min_reads
FROM live_clade_counts
UNION ALL
SELECT 'batch', '', file_path, ancestor_taxid, count(*), count(*) FILTER (distance = 0), 0
FROM read_calls JOIN reads USING (record_id) JOIN taxonomy_closure USING (taxid)
WHERE file_path NOT IN (SELECT file_path FROM records WHERE NOT well_formed)
GROUP BY file_path, ancestor_taxid
UNION ALL
SELECT 'stored', run_id, sample_id, taxid, greatest(clade_reads, 0), greatest(direct_reads, 0), 10
FROM first_report_lines
