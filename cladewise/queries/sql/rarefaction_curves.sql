-- uses: taxon_shares
SELECT run_id, sample_id, taxon_rank, depth_pct, sum(est_reads * depth_pct / 100) AS expected_reads,
       sum(1 - (1 - depth_pct / 100) ** est_reads) AS expected_taxa
FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100]) AS depth_pct FROM taxon_shares) GROUP BY ALL
