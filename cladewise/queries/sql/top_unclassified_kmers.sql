-- uses: canonical_windows, read_calls
WITH counts AS (
    SELECT sample_id, kmer, count(DISTINCT record_id) AS n_reads, count(*) AS kmer_count
    FROM canonical_windows
    WHERE record_id IN (SELECT record_id FROM read_calls WHERE status = 'U') GROUP BY ALL
)
SELECT sample_id, (row_number() OVER (PARTITION BY sample_id ORDER BY n_reads DESC, kmer))::INT
           AS place, kmer, n_reads, kmer_count
FROM counts QUALIFY place <= 20
