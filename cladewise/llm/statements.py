"""DuckDB SQL reference implementations of selected queries, not optimised for performance."""

_LOWER_A_TO_Z = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD = r"'[^\x20\x09-\x0D]+'"

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM ranked
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        {_LOWER_A_TO_Z}) AS line_key
    FROM lines),
judged AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped
    FROM keyed GROUP BY line_key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM keyed JOIN judged USING (line_key) GROUP BY doc_id
"""

SHARD_ASSIGNMENTS = """
WITH RECURSIVE jumps(doc_id, state, target) AS (
    SELECT doc_id, (doc_id::HUGEINT + 18446744073709551616) % 18446744073709551616, 0::BIGINT
    FROM documents
    UNION ALL
    SELECT doc_id, state, floor((target + 1) * (2147483648 / (state // 8589934592 + 1)))::BIGINT
    FROM (
        SELECT doc_id, (state * 2862933555777941757 + 1) % 18446744073709551616 AS state, target
        FROM jumps WHERE target < 41)),
shards AS (
    SELECT doc_id, max(target) FILTER (target < 40)::INTEGER AS shard,
        max(target) FILTER (target < 41)::INTEGER AS grown_shard
    FROM jumps GROUP BY doc_id)
SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size, 'key' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, grown_shard
FROM documents JOIN shards USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_A_TO_Z}), {_WORD}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH docs AS (
    SELECT doc_id, [source] AS host, text AS given, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), {_WORD}) AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place, unnest(list_transform(
        range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' '))) AS phrase
    FROM docs),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(8) t(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, regexp_extract_all(
        regexp_replace(translate(line, {_LOWER_A_TO_Z}), '[0-9]+', '0', 'g'), {_WORD}) AS normalised
    FROM (
        SELECT doc_id, host, md5(body) AS content, unnest(string_split(body, chr(10))) AS line
        FROM docs)
    WHERE regexp_matches(line, {_WORD})),
hosts AS (SELECT host, count(DISTINCT [given]) AS host_docs FROM docs GROUP BY host),
judged AS (
    SELECT host, normalised,
        len(normalised) <= 2 AND strlen(array_to_string(normalised, ' ')) <= 20 AS is_short,
        count(DISTINCT content) > greatest(4, if(is_short, 0.005 * any_value(host_docs), 0)) AS lost
    FROM lines JOIN hosts USING (host) GROUP BY host, normalised),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (lost) AS n_lost_lines, sum(len(normalised)) FILTER (lost) AS n_lost_words
    FROM lines JOIN judged USING (host, normalised) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lost_lines, 0) AS n_lost_lines, coalesce(n_lost_words, 0)::BIGINT AS n_lost_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)),
verdicts AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        2 * n_lost_words > n_words OR n_lost_words > 0 AND n_words - n_lost_words < 20 AS depleted
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_lost_lines, n_lost_words
FROM verdicts
"""

_ASSIGNMENT = """
assigned_{n} AS (
    SELECT vec_id, vector, cluster, list_sum(list_transform(
        list_zip(vector, centroid), lambda p: (p[1] - p[2]) * (p[1] - p[2])))::BIGINT AS distance
    FROM vectors, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""
_CENTROID_UPDATE = """
means_{n} AS (
    SELECT cluster, list((total - (total % size + size) % size) // size ORDER BY place) AS mean
    FROM (
        SELECT cluster, place, sum(vector[place])::BIGINT AS total, count(*) AS size
        FROM assigned_{n}, range(1, 65) t(place) GROUP BY ALL)
    GROUP BY cluster),
centroids_{next} AS (
    SELECT cluster, coalesce(mean, centroid) AS centroid
    FROM centroids_{n} LEFT JOIN means_{n} USING (cluster))"""
_ROUNDS = ",".join(
    f"{_ASSIGNMENT},{_CENTROID_UPDATE}".format(n=n, next=n + 1) for n in range(3)
)

EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, row_number() OVER () AS row_no,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id), vector) - 1)::INTEGER AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 16),{_ROUNDS},{_ASSIGNMENT.format(n=3)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3 JOIN centroids_3 USING (cluster)
"""
