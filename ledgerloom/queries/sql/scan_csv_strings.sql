-- uses: export_records
SELECT *
FROM (SELECT file_id, line_no, unnest(names) AS column_name, unnest(fields) AS cell_text
      FROM export_records WHERE fields IS NOT NULL)
WHERE column_name IS NOT NULL
