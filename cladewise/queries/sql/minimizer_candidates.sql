-- The value of every 21-base window of every read and contig; -1 where it is ambiguous.
-- uses: reads, contigs
WITH sequences AS (
    SELECT 'read' AS kind, record_id AS id, seq FROM reads
    UNION ALL SELECT 'contig', contig_id, seq FROM contigs
),
bases AS (
    SELECT kind, id, length(seq) AS length, unnest(split(seq, '')) AS base,
           unnest(range(1, length(seq) + 1)) AS pos
    FROM sequences
),
words AS (
    SELECT kind, id, length, pos,
           string_agg(base, '') OVER (PARTITION BY kind, id ORDER BY pos
                                      ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS word
    FROM bases
),
smaller AS (
    SELECT *, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS strand
    FROM words WHERE length(word) = 21
)
SELECT kind, id, length, pos,
       if(regexp_full_match(word, '[ACGT]*'),
          xor(try_cast('0b' || replace(replace(replace(replace(strand,
              'A', '00'), 'C', '01'), 'G', '10'), 'T', '11') AS BIGINT) & 4398045672243,
              842469693997),
          -1) AS candidate
FROM smaller
