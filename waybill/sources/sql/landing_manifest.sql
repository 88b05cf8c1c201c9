SELECT file_id, drop_id, file_name, received_at,
       octet_length(content) AS size_bytes,
       sha256(content) AS sha256,
       first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id)
           AS first_file_id,
       first_file_id <> file_id AS is_resend
FROM landing_files
