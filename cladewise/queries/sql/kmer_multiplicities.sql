-- uses: kmer_spectrum
SELECT sample_id, kmer_count AS multiplicity, count(*) AS n_kmers,
       sum(kmer_count) / sum(sum(kmer_count)) OVER (PARTITION BY sample_id) AS window_fraction
FROM kmer_spectrum GROUP BY sample_id, kmer_count
