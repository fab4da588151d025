-- uses: reads, length_histogram
SELECT sample_id, count(*) AS n_reads, sum(length)::BIGINT AS n_bases, min(length) AS min_length,
       max(length) AS max_length, avg(length) AS mean_length, median(length) AS median_length,
       first(length ORDER BY read_count DESC, length) AS modal_length,
       count(*) FILTER (length < 30) AS n_too_short
FROM reads JOIN length_histogram USING (sample_id, length)
GROUP BY sample_id
