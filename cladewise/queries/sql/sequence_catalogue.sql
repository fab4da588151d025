-- uses: contigs
SELECT genome, seq_id, regexp_replace(header, '^[^ \t\r\n]*[ \t\r\n]*', '') AS title, taxid, length,
       count(*) OVER (PARTITION BY genome, seq_id) AS n_records
FROM contigs JOIN genomes USING (genome)
WHERE seq != '' AND seq_id != ''
QUALIFY row_number() OVER (PARTITION BY genome, seq_id ORDER BY contig_id) = 1
