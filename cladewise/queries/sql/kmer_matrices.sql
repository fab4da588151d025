WITH histogram AS (
    SELECT file_path, split_part(line_text, e'\t', 2)::INT AS length, count(*) AS read_count
    FROM stage_lines
    WHERE file_kind = 'lengths' AND regexp_full_match(line_text, '[^\t]*\t[0-9]{1,5}')
    GROUP BY ALL
),
sizes AS (
    SELECT file_path, unnest(range(20, greatest(max(length), 201)))::INT AS k
    FROM histogram GROUP BY file_path
)
SELECT file_path, length, k, read_count, greatest(length - k + 1, 0) * read_count AS kmer_count
FROM histogram JOIN sizes USING (file_path)
