-- The estimate rows with the age of their publication: 1 for the newest of a sample and rank.
SELECT *, dense_rank() OVER (PARTITION BY sample_id, taxon_rank
                             ORDER BY published_at DESC, run_id DESC) AS age
FROM abundance_estimates
