-- uses: contigs
SELECT genome, row_number() OVER (PARTITION BY genome ORDER BY file_path, contig_id) AS seq_no,
       contig_id, trim(header_line, e' \t\r\n') || '|kraken:taxid|' || taxid AS tagged_header,
       seq_lines
FROM fasta_records JOIN genomes USING (genome)
WHERE taxid IS NOT NULL AND contig_id IN (SELECT contig_id FROM contigs)
  AND genome IN (SELECT unnest(includes) FROM library_builds)
