-- uses: reads, kmer_minimizers
WITH marked AS (
    SELECT *, pos = 1 OR minimizer IS DISTINCT FROM
                  lag(minimizer) OVER (PARTITION BY id ORDER BY pos) AS opens_run
    FROM kmer_minimizers WHERE kind = 'read'
),
numbered AS (
    SELECT id AS record_id, minimizer,
           (count(*) FILTER (opens_run) OVER (PARTITION BY id ORDER BY pos))::INT AS run_no
    FROM marked
)
SELECT record_id, sample_id, run_no, minimizer, count(*)::INT AS n_kmers
FROM numbered JOIN reads USING (record_id)
GROUP BY ALL
