-- The FASTQ records of all files, with their ids and whether they are well-formed.
SELECT *,
       ends_with(file_path, '.fq.gz') AS accepted,
       regexp_extract(file_path, '([^/_]*)\.fq\.gz$', 1) AS sample_id,
       replace(file_path[:-7], '/', '__') AS batch_sample_id,
       starts_with(coalesce(header_line, ''), '@')
           AND length(coalesce(seq, '')) = length(coalesce(qual, '')) AS well_formed
FROM fastq_records
