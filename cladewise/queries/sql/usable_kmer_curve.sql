-- uses: reads, live_kmer_curves
WITH stretches AS (
    SELECT sample_id, record_id, length(unnest(regexp_extract_all(seq, '[ACGT]+'))) AS bases
    FROM reads
)
SELECT c.sample_id, k, kmer_count, coalesce(sum(bases - k + 1), 0)::BIGINT AS usable_kmers,
       count(DISTINCT record_id) AS usable_reads
FROM live_kmer_curves c LEFT JOIN stretches s ON s.sample_id = c.sample_id AND bases >= k
GROUP BY ALL
