-- uses: reads
SELECT sample_id, file_path, read_name, seq, qual, length FROM reads
