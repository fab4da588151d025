-- uses: canonical_windows
SELECT sample_id, kmer, count(*) AS kmer_count FROM canonical_windows GROUP BY ALL
