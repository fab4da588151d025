-- The canonical form of every unambiguous 30-mer of every read.
-- uses: reads
SELECT record_id, sample_id, least(word, reverse(translate(word, 'ACGT', 'TGCA'))) AS kmer
FROM (SELECT record_id, sample_id, substr(seq, unnest(range(1, length - 28)), 30) AS word
      FROM reads)
WHERE regexp_full_match(word, '[ACGT]*')
