-- uses: require_columns
SELECT file_id, file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
       string_split(file_path, '.')[-1] AS file_format
FROM statement_files ANTI JOIN require_columns USING (file_id)
