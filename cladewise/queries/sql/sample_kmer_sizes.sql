-- The values of k on each sample's curve.
-- uses: reads
SELECT sample_id, unnest(range(20, greatest(max(length), 201)))::INT AS k
FROM reads GROUP BY sample_id
