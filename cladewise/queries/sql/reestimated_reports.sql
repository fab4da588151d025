-- uses: redistributed_reads, parsed_distributions
SELECT * EXCLUDE (job, taxon_name, taxonomy_lvl) FROM redistributed_reads
WHERE job = 'stored' AND run_id IN (SELECT run_id FROM parsed_distributions WHERE read_len = 50)
