SELECT make_timestamp(epoch_us(noted_at))::DATE AS note_date,
       count(*) FILTER (stage = 'kraken2' AND status = 'START') AS n_started,
       count(*) FILTER (status = 'SKIP' AND taxon_rank = '-') AS n_skipped,
       n_skipped + count(*) FILTER (taxon_rank = 'species' AND status IN ('OK', 'SKIP', 'FAIL'))
           AS n_processed,
       count(*) FILTER (status = 'FAIL') AS n_failed
FROM (SELECT DISTINCT * FROM run_notes WHERE noted_at IS NOT NULL) GROUP BY note_date
