-- uses: reads
SELECT DISTINCT sample_id, length, count(*) OVER (PARTITION BY sample_id, length) AS read_count,
       cume_dist() OVER (PARTITION BY sample_id ORDER BY length) AS cumulative_fraction
FROM reads
