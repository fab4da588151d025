-- uses: reads, contigs
WITH target AS (SELECT contig_id, masked_seq, seq AS bases FROM contigs WHERE genome = 'fowl_ref'),
anchors AS (
    SELECT contig_id, pos, substr(masked_seq, pos, 21) AS word
    FROM (SELECT contig_id, masked_seq, unnest(range(1, length(bases) - 19)) AS pos FROM target)
    WHERE regexp_full_match(word, '[ACGT]*')
),
strands AS (
    SELECT record_id, sample_id, length, unnest(['+', '-']) AS strand,
           unnest([seq, reverse(translate(seq, 'ACGT', 'TGCA'))]) AS laid
    FROM reads
),
candidates AS (
    SELECT DISTINCT record_id, sample_id, length, strand, laid, contig_id,
           pos - skipped AS start_pos
    FROM (SELECT *, unnest(range(length - 20)) AS skipped FROM strands)
    JOIN anchors ON word = substr(laid, skipped + 1, 21)
),
placements AS (
    SELECT record_id, sample_id, contig_id, start_pos, strand,
           len([i FOR i IN range(1, length + 1)
                IF laid[i] != stretch[i] OR laid[i] NOT IN ('A', 'C', 'G', 'T')])::INT AS mismatches
    FROM (SELECT candidates.*, substr(bases, start_pos, length) AS stretch
          FROM candidates JOIN target USING (contig_id) WHERE start_pos >= 1)
    WHERE length(stretch) = length
)
SELECT *, count(*) OVER (PARTITION BY record_id, mismatches) AS n_best
FROM placements WHERE mismatches <= 3
QUALIFY row_number() OVER (PARTITION BY record_id
                           ORDER BY mismatches, contig_id, start_pos, strand = '-') = 1
