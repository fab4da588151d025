-- uses: contigs
WITH measured AS (
    SELECT *, length(regexp_replace(seq, '[^ACGT]', '', 'g')) AS known,
           length(regexp_replace(seq, '[^GC]', '', 'g')) AS gc,
           2 * sum(length) OVER (PARTITION BY genome ORDER BY length DESC)
               >= sum(length) OVER (PARTITION BY genome) AS holds_half
    FROM contigs
)
SELECT genome, count(DISTINCT file_path) AS n_files, count(*) AS n_contigs,
       sum(length)::BIGINT AS total_bases, max(length) AS longest,
       max(length) FILTER (holds_half) AS n50, sum(length - known)::BIGINT AS ambiguous_bases,
       sum(gc) / nullif(sum(known), 0) AS gc_fraction
FROM measured GROUP BY genome
