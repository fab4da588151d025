WITH lines AS (
    SELECT file_path, line_no, split(line_text, ',') AS cells
    FROM stage_lines WHERE file_kind = 'kmer_matrix'
),
k_columns AS (
    SELECT file_path, place, label[3:]::INT AS k
    FROM (SELECT file_path, unnest(cells) AS label, generate_subscripts(cells, 1) AS place
          FROM lines WHERE line_no = 1)
    WHERE regexp_full_match(label, 'k_[0-9]{1,5}')
),
totals AS (
    SELECT file_path, k,
           sum(if(line_no != 1 AND regexp_full_match(cells[place], '[0-9]{1,15}'),
                  try_cast(cells[place] AS BIGINT), 0))::BIGINT AS kmer_count
    FROM k_columns JOIN lines USING (file_path)
    GROUP BY ALL
),
slopes AS (
    SELECT *, k - lag(k) OVER curve AS p, lead(k) OVER curve - k AS q,
           (kmer_count - lag(kmer_count) OVER curve) / p AS a,
           (lead(kmer_count) OVER curve - kmer_count) / q AS b
    FROM totals
    WINDOW curve AS (PARTITION BY file_path ORDER BY k)
)
SELECT file_path, k, kmer_count, coalesce((q * a + p * b) / (p + q), a, b) AS dkmer_dk FROM slopes
