-- uses: reads
WITH molecules AS (
    SELECT sample_id, count(*) AS n_copies FROM reads WHERE seq != ''
    GROUP BY sample_id, least(seq, reverse(translate(seq, 'ACGT', 'TGCA')))
)
SELECT sample_id, n_copies, count(*) AS n_molecules,
       sum(n_copies) / sum(sum(n_copies)) OVER (PARTITION BY sample_id) AS read_fraction
FROM molecules GROUP BY sample_id, n_copies
