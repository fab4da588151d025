-- uses: reads, library_calls
SELECT record_id, sample_id, regexp_extract(read_name, '^[^ \t]*') AS read_id,
       if(taxid IS NULL, 'U', 'C') AS status, coalesce(taxid, 0) AS taxid, length
FROM reads LEFT JOIN (FROM library_calls WHERE build_name = 'standard') USING (record_id)
