-- uses: redistributed_reads
SELECT * EXCLUDE (job, run_id) FROM redistributed_reads WHERE job = 'workflow'
