-- uses: reads, sample_kmer_sizes
SELECT sample_id, k, sum(greatest(length - k + 1, 0))::BIGINT AS kmer_count,
       count(*) FILTER (length >= k) AS n_reads
FROM reads JOIN sample_kmer_sizes USING (sample_id)
GROUP BY ALL
