-- uses: taxon_shares
SELECT run_id, sample_id, taxon_rank,
       (row_number() OVER (PARTITION BY run_id, sample_id, taxon_rank
                           ORDER BY est_reads DESC, taxonomy_id))::INT AS place,
       taxonomy_id, clade, est_reads, share
FROM taxon_shares QUALIFY place <= 5
