-- uses: reads, estimated_abundance
WITH cells AS (
    SELECT DISTINCT taxon_rank, taxon_name, taxonomy_id,
           unnest((SELECT list(DISTINCT sample_id) FROM reads)) AS sample_id
    FROM estimated_abundance
)
SELECT taxon_rank, 'kraken_bracken' AS classifier, trim(cells.taxon_name, e' \t') AS clade,
       taxonomy_id::VARCHAR AS tax_id, sample_id,
       if(fraction_total_reads >= 0.001, fraction_total_reads, 0) AS abundance
FROM cells LEFT JOIN estimated_abundance USING (taxon_rank, taxonomy_id, sample_id)
