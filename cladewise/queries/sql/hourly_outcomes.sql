SELECT to_timestamp(floor(epoch(noted_at) / 3600) * 3600) AS hour_start, stage, count(*) AS n_notes,
       count(*) FILTER (status = 'OK') AS n_ok, count(*) FILTER (status = 'SKIP') AS n_skip,
       count(*) FILTER (status = 'FAIL') AS n_fail,
       n_fail / nullif(n_ok + n_skip + n_fail, 0) AS fail_rate
FROM (SELECT DISTINCT * FROM run_notes WHERE noted_at IS NOT NULL) GROUP BY hour_start, stage
