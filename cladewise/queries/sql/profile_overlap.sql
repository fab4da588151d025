-- uses: taxon_shares
SELECT run_id, taxon_rank, a.sample_id AS sample_a, b.sample_id AS sample_b,
       count(*) FILTER (a.taxonomy_id = b.taxonomy_id) AS n_shared,
       sum(if(a.taxonomy_id = b.taxonomy_id, least(a.share, b.share), 0)) AS overlap
FROM taxon_shares a JOIN taxon_shares b USING (run_id, taxon_rank)
WHERE a.sample_id < b.sample_id GROUP BY ALL
