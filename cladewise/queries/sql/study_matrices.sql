WITH newest AS (
    FROM abundance_estimates
    QUALIFY rank() OVER (PARTITION BY sample_id, taxon_rank ORDER BY published_at DESC, run_id DESC) = 1
),
summed AS (
    SELECT taxon_rank, sample_id, trim(coalesce(taxon_name, ''), ' ' || chr(9)) AS clade,
           coalesce(taxonomy_id::VARCHAR, '') AS tax_id,
           sum(fraction_total_reads) FILTER (
               fraction_total_reads >= 0.001 AND NOT isnan(fraction_total_reads)) AS abundance
    FROM newest GROUP BY ALL
)
SELECT taxon_rank, 'kraken_bracken' AS classifier, clade, tax_id, sample_id, run_id,
       coalesce(abundance, 0) AS abundance
FROM (SELECT DISTINCT taxon_rank, clade, tax_id FROM summed)
JOIN (SELECT DISTINCT taxon_rank, sample_id, run_id FROM newest) USING (taxon_rank)
LEFT JOIN summed USING (taxon_rank, sample_id, clade, tax_id)
