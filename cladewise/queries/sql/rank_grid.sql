WITH wanted AS (
    SELECT DISTINCT run_id, sample_id,
           unnest(['phylum', 'family', 'genus', 'species']) AS taxon_rank
    FROM abundance_estimates
)
SELECT run_id, sample_id, taxon_rank, upper(taxon_rank[1]) AS rank_code,
       count(published_at) AS n_rows, if(n_rows > 0, 'OK', 'EMPTY') AS status,
       coalesce(sum(new_est_reads), 0)::BIGINT AS est_reads,
       coalesce(sum(fraction_total_reads) FILTER (isfinite(fraction_total_reads)), 0)
           AS fraction_sum,
       count(max(published_at)) OVER (PARTITION BY run_id, taxon_rank) AS n_samples_at_rank
FROM wanted LEFT JOIN abundance_estimates USING (run_id, sample_id, taxon_rank)
GROUP BY run_id, sample_id, taxon_rank
