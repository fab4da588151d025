-- The minimizer of every 30-mer of every read and contig; null where it is ambiguous.
-- uses: minimizer_candidates
SELECT kind, id, pos,
       nullif(min(candidate) OVER (PARTITION BY kind, id ORDER BY pos
                                   ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING), -1) AS minimizer
FROM minimizer_candidates
QUALIFY pos + 29 <= length
