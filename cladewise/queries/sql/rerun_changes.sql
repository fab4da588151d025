-- uses: ranked_estimates
WITH runs AS (
    SELECT sample_id, taxon_rank, max(run_id) FILTER (age = 2) AS old_run_id,
           max(run_id) FILTER (age = 1) AS new_run_id
    FROM ranked_estimates GROUP BY ALL HAVING max(age) > 1
)
SELECT sample_id, taxon_rank, taxonomy_id, old_run_id, new_run_id,
       coalesce(sum(new_est_reads) FILTER (age = 2), 0)::BIGINT AS old_reads,
       coalesce(sum(new_est_reads) FILTER (age = 1), 0)::BIGINT AS new_reads,
       CASE WHEN min(age) = 2 THEN 'old_only' WHEN max(age) = 1 THEN 'new_only' ELSE 'both' END
           AS presence
FROM ranked_estimates JOIN runs USING (sample_id, taxon_rank)
WHERE age <= 2 AND taxonomy_id IS NOT NULL GROUP BY ALL
