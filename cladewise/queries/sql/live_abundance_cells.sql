-- uses: standardized_estimates
SELECT run_id, taxon_rank, classifier, trim(coalesce(clade, ''), e' \t') AS clade,
       coalesce(tax_id::VARCHAR, '') AS tax_id, sample_id, sum(abundance) AS abundance
FROM standardized_estimates GROUP BY ALL
