WITH lines AS (
    SELECT run_id, file_path, line_no,
           regexp_replace(regexp_extract(file_path, '[^_]*$'), '\.csv$', '') AS taxon_rank,
           [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM stage_lines
    WHERE file_kind = 'standardized'
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}')
),
files AS (
    SELECT run_id, taxon_rank, file_path, fields[4] AS sample_id FROM lines WHERE line_no = 1
    WINDOW matrix AS (PARTITION BY run_id, taxon_rank)
    QUALIFY count(*) OVER matrix = count(DISTINCT fields[4]) OVER matrix
),
cells AS (
    SELECT run_id, taxon_rank, trim(fields[1], e' \t') AS classifier,
           trim(fields[2], e' \t') AS clade, trim(fields[3], e' \t') AS tax_id, sample_id,
           sum(try_cast(fields[4] AS DOUBLE))
               FILTER (isfinite(try_cast(fields[4] AS DOUBLE))) AS total
    FROM lines JOIN files USING (run_id, taxon_rank, file_path) WHERE line_no != 1 GROUP BY ALL
)
SELECT run_id, taxon_rank, classifier, clade, tax_id, sample_id, coalesce(total, 0) AS abundance
FROM (SELECT DISTINCT run_id, taxon_rank, classifier, clade, tax_id FROM cells)
JOIN files USING (run_id, taxon_rank)
LEFT JOIN cells USING (run_id, taxon_rank, classifier, clade, tax_id, sample_id)
