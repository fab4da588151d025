-- uses: reads
SELECT sample_id, record_id, read_name, length FROM reads
