SELECT file_id, file_path,
       if(regexp_matches(file_path, '\.(csv|parquet|feather|avro)$'), 'columns', 'extension') AS problem,
       if(problem = 'columns', array_to_string(absent, ','), NULL) AS missing_columns
FROM (SELECT *, [n FOR n IN ['Date', 'Amount', 'Description'] IF NOT list_contains(column_names, n)] AS absent
      FROM statement_files)
WHERE problem = 'extension' OR len(absent) > 0
