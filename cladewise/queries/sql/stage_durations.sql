WITH followed AS (
    SELECT *, lead(note) OVER (PARTITION BY sample_id ORDER BY note_id) AS successor
    FROM (SELECT DISTINCT * FROM run_notes) note
)
SELECT note_id, sample_id, stage, taxon_rank, CASE
    WHEN successor.status IN ('OK', 'SKIP', 'FAIL') AND successor.stage = stage
         AND successor.taxon_rank = taxon_rank THEN successor.status
    WHEN stage = 'kraken2' AND successor.stage = 'bracken' THEN 'OK'
    ELSE 'OPEN'
END AS outcome,
if(outcome = 'OPEN', NULL, (epoch_us(successor.noted_at) - epoch_us(noted_at)) / 1e6)
    AS elapsed_seconds
FROM followed WHERE status = 'START'
