-- uses: ranked_estimates
WITH loads AS (
    SELECT *, published_at < TIMESTAMPTZ '2025-04-15 00:00:00+00' AS early,
           NOT early AND bool_or(early) OVER (PARTITION BY sample_id, taxon_rank) AS replaced
    FROM ranked_estimates
)
SELECT sample_id, taxon_rank, taxonomy_id, run_id, published_at,
       coalesce(sum(new_est_reads), 0)::BIGINT AS est_reads, replaced
FROM loads WHERE age = 1 AND taxonomy_id IS NOT NULL GROUP BY ALL
