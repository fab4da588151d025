-- uses: taxon_shares
SELECT run_id, sample_id, taxon_rank, sum(est_reads)::BIGINT AS total_reads, count(*) AS n_taxa,
       0 - sum(share * ln(share)) AS shannon, 1 / sum(share * share) AS inverse_simpson
FROM taxon_shares GROUP BY ALL
