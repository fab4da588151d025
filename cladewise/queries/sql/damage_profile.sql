-- uses: reads, contigs, read_placements
WITH laid AS (
    SELECT r.sample_id, r.seq, substr(c.seq, start_pos, r.length) AS forward,
           if(strand = '+', forward, reverse(translate(forward, 'ACGT', 'TGCA'))) AS stretch
    FROM read_placements JOIN reads r USING (record_id) JOIN contigs c USING (contig_id)
),
counts AS (
    SELECT sample_id, end_pos, count(*) FILTER (stretch[end_pos] = 'C') AS n_c,
           count(*) FILTER (stretch[end_pos] = 'C' AND seq[end_pos] = 'T') AS n_c_to_t,
           count(*) FILTER (stretch[-end_pos] = 'G') AS n_g,
           count(*) FILTER (stretch[-end_pos] = 'G' AND seq[-end_pos] = 'A') AS n_g_to_a
    FROM (SELECT *, unnest(range(1, 16))::INT AS end_pos FROM laid) GROUP BY ALL
)
SELECT *, n_c_to_t / nullif(n_c, 0) AS c_to_t_rate, n_g_to_a / nullif(n_g, 0) AS g_to_a_rate
FROM counts
