-- The well-formed records of accepted files.
-- uses: records
SELECT record_id, sample_id, file_path, header_line[2:] AS read_name,
       translate(coalesce(seq, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS seq,
       coalesce(qual, '') AS qual, length(coalesce(seq, ''))::INT AS length, sequenced_at
FROM records
WHERE accepted AND well_formed
