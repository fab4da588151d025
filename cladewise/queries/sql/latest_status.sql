WITH tries AS (
    SELECT sample_id, count(DISTINCT note_id) AS n_tries, max(note_id) AS latest,
           first(noted_at ORDER BY note_id DESC) AS started_at
    FROM run_notes WHERE stage = 'kraken2' AND status = 'START' GROUP BY ALL
),
states AS (
    SELECT sample_id, n_tries, started_at, CASE
        WHEN bool_or(status = 'FAIL') THEN 'failed'
        WHEN bool_or(status = 'SKIP' AND taxon_rank = '-') THEN 'skipped'
        WHEN count(DISTINCT taxon_rank)
             FILTER (taxon_rank IN ('phylum', 'species') AND status IN ('OK', 'SKIP')) = 2
            THEN 'done'
        ELSE 'unfinished'
    END AS state
    FROM tries JOIN run_notes USING (sample_id) WHERE note_id >= latest GROUP BY ALL
)
SELECT *, state IN ('failed', 'unfinished') AS needs_rerun FROM states
