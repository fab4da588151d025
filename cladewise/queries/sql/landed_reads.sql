-- uses: records
SELECT sample_id,
       coalesce(strftime(make_timestamp(epoch_us(sequenced_at)), '%Y-%m-%d'), 'unknown')
           AS sequenced_on,
       count(*) AS n_reads, sum(length(coalesce(seq, '')))::BIGINT AS n_bases
FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM records WHERE accepted AND well_formed)
GROUP BY ALL
