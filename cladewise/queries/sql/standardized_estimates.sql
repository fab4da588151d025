SELECT run_id, sample_id, taxon_rank, 'kraken_bracken' AS classifier, taxon_name AS clade,
       taxonomy_id AS tax_id,
       if(fraction_total_reads >= 0.001 AND NOT isnan(fraction_total_reads),
          fraction_total_reads, 0) AS abundance
FROM abundance_estimates
