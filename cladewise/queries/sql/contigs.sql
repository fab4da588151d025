-- The records of FASTA files, with cleaned headers and sequences.
SELECT contig_id, genome, file_path,
       regexp_replace(trim(header_line, e' \t\r\n'), '^>', '') AS header,
       regexp_extract(header, '^[^ \t\r\n|]*') AS seq_id,
       translate(coalesce(seq_lines, ''), e' \t\r\n', '') AS masked_seq,
       translate(masked_seq, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS seq,
       length(masked_seq) AS length
FROM fasta_records
WHERE ends_with(file_path, '.fna') OR ends_with(file_path, '.fasta')
