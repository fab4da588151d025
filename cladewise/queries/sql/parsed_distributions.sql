WITH lines AS (
    SELECT *, split(split_part(line_text, e'\t', 2), ' ') AS entries,
           regexp_extract(file_path, '(^|/)database([0-9]{1,5})mers\.kmer_distrib$', 2) AS digits
    FROM stage_lines
    WHERE file_kind = 'distribution' AND regexp_full_match(line_text, '[0-9]{1,15}\t[^\t]*')
),
numbers AS (
    SELECT run_id, digits::INT AS read_len, split_part(line_text, e'\t', 1)::BIGINT AS mapped_taxid,
           try_cast(split(entry, ':') AS BIGINT[]) AS parts, file_path, line_no, place
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lines)
    WHERE digits != '' AND regexp_full_match(entry, '[0-9]{1,15}:[0-9]{1,15}:[0-9]{1,15}')
)
SELECT run_id, read_len, mapped_taxid, parts[1] AS genome_taxid, parts[2] AS n_mapped,
       parts[3] AS n_total
FROM numbers WHERE n_total > 0
QUALIFY row_number() OVER (PARTITION BY run_id, read_len, mapped_taxid, genome_taxid
                           ORDER BY file_path, line_no, place) = 1
