-- uses: reads, read_calls, minimizer_runs, minimizer_index
WITH called AS (
    SELECT c.sample_id, taxid, count(*) AS direct_reads,
           count(DISTINCT least(seq, reverse(translate(seq, 'ACGT', 'TGCA')))) AS n_molecules
    FROM read_calls c JOIN reads USING (record_id) WHERE taxid != 0 GROUP BY ALL
),
seen AS (
    SELECT sample_id, taxid, sum(n_kmers)::BIGINT AS hit_kmers,
           count(DISTINCT minimizer) AS seen_minimizers
    FROM minimizer_runs JOIN minimizer_index USING (minimizer) GROUP BY ALL
),
entries AS (SELECT taxid, count(*) AS index_minimizers FROM minimizer_index GROUP BY taxid)
SELECT sample_id, taxid, coalesce(direct_reads, 0) AS direct_reads,
       coalesce(n_molecules, 0) AS n_molecules, coalesce(hit_kmers, 0) AS hit_kmers,
       coalesce(seen_minimizers, 0) AS seen_minimizers,
       coalesce(index_minimizers, 0) AS index_minimizers,
       coalesce(seen_minimizers, 0) / entries.index_minimizers AS coverage
FROM called FULL JOIN seen USING (sample_id, taxid) LEFT JOIN entries USING (taxid)
