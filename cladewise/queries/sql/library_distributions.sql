-- The calls of all windows of 50 bases for every build, and of 75 bases for the standard build.
-- uses: library_contigs, library_indexes, kmer_minimizers, taxonomy_closure
WITH sized AS (
    SELECT *, unnest(if(build_name = 'standard', [50, 75], [50])) AS read_len FROM library_contigs
),
hits AS (
    SELECT build_name, read_len, contig_id, start, taxid, count(*) AS kmers
    FROM (SELECT build_name, read_len, contig_id, i.taxid,
                 unnest(range(pos - read_len + 30, pos + 1)) AS start
          FROM sized JOIN kmer_minimizers ON kind = 'contig' AND id = contig_id
          JOIN library_indexes i USING (build_name, minimizer))
    GROUP BY ALL
),
lineages AS (SELECT taxid, list(ancestor_taxid) AS lineage FROM taxonomy_closure GROUP BY taxid),
scores AS (
    SELECT build_name, read_len, contig_id, start, hit.taxid,
           sum(other.kmers) FILTER (list_contains(lineage, other.taxid)) AS score
    FROM hits hit JOIN lineages USING (taxid)
    JOIN hits other USING (build_name, read_len, contig_id, start)
    GROUP BY ALL
),
-- A genome's own hits lie on one lineage, so their scores cannot tie.
calls AS (
    SELECT build_name, read_len, contig_id, start, arg_max(taxid, score) AS called
    FROM scores GROUP BY ALL
),
counts AS (
    SELECT build_name, read_len, taxid AS genome_taxid, coalesce(called, 0) AS mapped_taxid,
           count(*) AS n_mapped
    FROM (SELECT *, unnest(range(1, length - read_len + 2)) AS start FROM sized)
    LEFT JOIN calls USING (build_name, read_len, contig_id, start)
    GROUP BY ALL
)
SELECT *, (sum(n_mapped) OVER (PARTITION BY build_name, read_len, genome_taxid))::BIGINT AS n_total
FROM counts
