-- uses: taxonomy_closure
WITH lines AS (
    SELECT file_path, line_no, fields[2] AS read_id, try_cast(fields[3] AS BIGINT) AS old_taxid,
           split(fields[5], ' ') AS items
    FROM (SELECT *, split(line_text, e'\t') AS fields FROM stage_lines WHERE file_kind = 'calls')
    WHERE len(fields) = 5 AND regexp_full_match(fields[3], '[0-9]{1,15}')
      AND regexp_full_match(fields[5] || ' ', '((A|[0-9]{1,15}):[0-9]{1,15} )+')
),
hits AS (
    SELECT file_path, line_no, try_cast(split_part(item, ':', 1) AS BIGINT) AS taxid,
           split_part(item, ':', 2)::BIGINT AS kmers
    FROM (SELECT *, unnest(items) AS item FROM lines)
),
totals AS (
    SELECT file_path, line_no, sum(if(taxid IS NULL, 0, kmers)) AS total FROM hits GROUP BY ALL
),
supports AS (
    SELECT file_path, line_no, ancestor_taxid, sum(kmers) AS support
    FROM hits JOIN taxonomy_closure USING (taxid) GROUP BY ALL
)
SELECT file_path, line_no, confidence_pct, read_id, total::BIGINT AS n_kmers, old_taxid,
       coalesce(arg_max(ancestor_taxid, ancestor_depth)
                FILTER (100 * coalesce(support, 0) >= confidence_pct * total), 0) AS new_taxid
FROM (SELECT *, unnest([10, 25, 50]) AS confidence_pct FROM lines)
JOIN totals USING (file_path, line_no)
LEFT JOIN taxonomy_closure ON taxid = old_taxid
LEFT JOIN supports USING (file_path, line_no, ancestor_taxid)
GROUP BY ALL
