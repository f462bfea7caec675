SELECT file_id, regexp_replace(string_split(file_path, '/')[-1], '\.csv$', '') AS ledger_name
FROM balance_files
