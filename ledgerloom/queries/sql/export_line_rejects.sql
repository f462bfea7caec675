-- uses: export_records
SELECT file_id, line_no, line_text, problem
FROM export_records
WHERE layout_problem IS NULL AND problem IS NOT NULL
