-- uses: read_calls, ancestors_at_ranks
WITH ranked AS (
    SELECT *, avg(length) OVER (PARTITION BY sample_id) AS sample_mean
    FROM read_calls JOIN ancestors_at_ranks USING (taxid)
    WHERE taxon_rank = 'species' AND ancestor_taxid IS NOT NULL
)
SELECT sample_id, ancestor_taxid AS taxonomy_id, count(*) AS n_reads,
       sum(length)::BIGINT AS n_bases, avg(length) AS mean_length,
       stddev_pop(length) AS length_deviation, avg(length / sample_mean) AS length_ratio
FROM ranked GROUP BY ALL
