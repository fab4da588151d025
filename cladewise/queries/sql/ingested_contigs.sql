-- uses: contigs
SELECT genome, file_path, header, seq_id, seq, length FROM contigs
