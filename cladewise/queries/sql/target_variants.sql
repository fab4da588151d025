-- uses: reads, contigs, read_placements
WITH molecules AS (
    SELECT * FROM read_placements JOIN reads USING (record_id, sample_id)
    QUALIFY row_number() OVER (
        PARTITION BY sample_id, contig_id, start_pos, length, strand
        ORDER BY list_sum([unicode(qual[i]) FOR i IN range(1, length + 1)]) DESC, seq, qual) = 1
),
evidence AS (
    SELECT sample_id, contig_id, start_pos + if(strand = '+', i - 1, length - i) AS pos,
           if(strand = '+', seq[i], translate(seq[i], 'ACGT', 'TGCA')) AS base
    FROM (SELECT *, unnest(range(1, length + 1)) AS i FROM molecules)
    WHERE seq[i] IN ('A', 'C', 'G', 'T') AND unicode(qual[i]) - 33 >= 20
      AND NOT (seq[i] = 'T' AND i <= 3) AND NOT (seq[i] = 'A' AND i > length - 3)
),
genome_bases AS (
    SELECT contig_id, unnest(range(1, length + 1)) AS pos, unnest(split(seq, '')) AS ref_base
    FROM contigs WHERE genome = 'fowl_ref'
),
sites AS (
    SELECT DISTINCT contig_id, pos, ref_base
    FROM evidence JOIN genome_bases USING (contig_id, pos)
    WHERE ref_base IN ('A', 'C', 'G', 'T') AND base != ref_base
    GROUP BY contig_id, pos, ref_base, base HAVING count(*) >= 2
)
SELECT contig_id, pos, ref_base, sample_id,
       count(*) FILTER (base = 'A') AS n_a, count(*) FILTER (base = 'C') AS n_c,
       count(*) FILTER (base = 'G') AS n_g, count(*) FILTER (base = 'T') AS n_t
FROM evidence JOIN sites USING (contig_id, pos) GROUP BY ALL
