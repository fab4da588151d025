-- uses: live_kmer_curves
SELECT sample_id, k, kmer_count,
       coalesce((lead(kmer_count) OVER curve - lag(kmer_count) OVER curve) / 2,
                lead(kmer_count) OVER curve - kmer_count,
                kmer_count - lag(kmer_count) OVER curve) AS dkmer_dk
FROM live_kmer_curves
WINDOW curve AS (PARTITION BY sample_id ORDER BY k)
