-- The reads and the share of each taxon with reads in each profile.
SELECT *, est_reads / sum(est_reads) OVER (PARTITION BY run_id, sample_id, taxon_rank) AS share
FROM (SELECT run_id, sample_id, taxon_rank, taxonomy_id, min(trim(taxon_name, e' \t')) AS clade,
             sum(new_est_reads)::BIGINT AS est_reads
      FROM abundance_estimates WHERE taxonomy_id IS NOT NULL AND new_est_reads > 0 GROUP BY ALL)
