-- uses: taxon_shares
WITH compared AS (
    SELECT s.* EXCLUDE (clade), count(DISTINCT c.sample_id) AS n_controls,
           max(if(c.taxonomy_id = s.taxonomy_id, c.est_reads, 0)) AS control_reads
    FROM taxon_shares s
    LEFT JOIN taxon_shares c
           ON c.run_id = s.run_id AND c.taxon_rank = s.taxon_rank AND c.sample_id LIKE 'BLANK%'
    WHERE s.sample_id NOT LIKE 'BLANK%' GROUP BY ALL
)
SELECT *, if(n_controls > 0, est_reads <= control_reads, NULL) AS suspect FROM compared
