-- uses: reads, contigs, read_placements
WITH bases AS (
    SELECT p.sample_id, contig_id, unnest(range(start_pos, start_pos + length)) AS pos
    FROM read_placements p JOIN reads USING (record_id)
),
piles AS (
    SELECT sample_id, count(*) AS n_bases, count(DISTINCT (contig_id, pos)) AS covered_bases,
           (SELECT sum(length) FROM contigs WHERE genome = 'fowl_ref') AS size
    FROM bases GROUP BY sample_id
),
placed AS (
    SELECT sample_id, count(*) AS n_reads, avg(mismatches) AS mean_mismatches
    FROM read_placements GROUP BY sample_id
)
SELECT placed.*, n_bases / size AS depth, covered_bases, covered_bases / size AS breadth,
       breadth / (1 - exp(-depth)) AS evenness
FROM placed JOIN piles USING (sample_id)
