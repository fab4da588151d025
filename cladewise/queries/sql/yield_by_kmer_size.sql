-- uses: reads, minimizer_candidates, library_contigs, taxonomy_closure, ancestors_at_ranks
WITH kmers AS MATERIALIZED (
    SELECT kind, id, pos, k, nullif(list_min(candidates[:k - 20]), -1) AS minimizer
    FROM (SELECT *, unnest([25, 27, 30]) AS k, list(candidate) OVER (
              PARTITION BY kind, id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
          ) AS candidates FROM minimizer_candidates)
    WHERE pos + k - 1 <= length
),
holders AS (
    SELECT *, count(*) OVER (PARTITION BY k, minimizer) AS n
    FROM (SELECT DISTINCT k, minimizer, taxid
          FROM library_contigs JOIN kmers ON kind = 'contig' AND id = contig_id
          WHERE build_name = 'standard' AND minimizer IS NOT NULL)
),
entries AS (
    SELECT k, minimizer, arg_max(ancestor_taxid, ancestor_depth) AS taxid
    FROM (SELECT k, minimizer, ancestor_taxid, ancestor_depth, n
          FROM holders JOIN taxonomy_closure USING (taxid) GROUP BY ALL HAVING count(*) = n)
    GROUP BY ALL
),
hits AS (
    SELECT k, id, taxid, count(*) AS kmers, count(*) FILTER (opens_run) AS runs
    FROM (SELECT *, minimizer IS DISTINCT FROM
                    lag(minimizer) OVER (PARTITION BY k, id ORDER BY pos) AS opens_run
          FROM kmers WHERE kind = 'read')
    JOIN entries USING (k, minimizer) GROUP BY ALL
),
scores AS (
    SELECT hit.*, sum(other.kmers) AS score
    FROM hits hit JOIN taxonomy_closure USING (taxid)
    JOIN hits other ON other.k = hit.k AND other.id = hit.id AND other.taxid = ancestor_taxid
    GROUP BY ALL
),
best AS (
    SELECT k, id, taxid, count(*) OVER (PARTITION BY k, id, score) AS n FROM scores
    WINDOW own AS (PARTITION BY k, id)
    QUALIFY sum(runs) OVER own >= 2 AND score = max(score) OVER own
),
calls AS (
    SELECT k, id AS record_id, arg_max(ancestor_taxid, ancestor_depth) AS taxid
    FROM (SELECT k, id, ancestor_taxid, ancestor_depth, n
          FROM best JOIN taxonomy_closure USING (taxid) GROUP BY ALL HAVING count(*) = n)
    GROUP BY ALL
)
SELECT sample_id, k, count(*) AS n_reads, count(*) FILTER (length < k) AS n_too_short,
       count(taxid) AS n_classified, count(ancestor_taxid) AS n_species
FROM (SELECT *, unnest([25, 27, 30]) AS k FROM reads)
LEFT JOIN calls USING (k, record_id)
LEFT JOIN (FROM ancestors_at_ranks WHERE taxon_rank = 'species') USING (taxid)
GROUP BY ALL
