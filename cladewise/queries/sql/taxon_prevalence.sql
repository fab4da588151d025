-- uses: standardized_estimates
WITH cells AS (
    SELECT run_id, sample_id, taxon_rank, tax_id AS taxonomy_id, sum(abundance) AS abundance
    FROM standardized_estimates GROUP BY ALL
),
files AS (SELECT taxon_rank, count(DISTINCT (run_id, sample_id)) AS n_files FROM cells GROUP BY ALL)
SELECT taxon_rank, taxonomy_id, n_files, count(*) FILTER (abundance > 0) AS n_detected,
       n_detected / n_files AS prevalence, sum(abundance) / n_files AS mean_abundance,
       max(abundance) AS max_abundance
FROM cells JOIN files USING (taxon_rank) WHERE taxonomy_id IS NOT NULL
GROUP BY taxon_rank, taxonomy_id, n_files
