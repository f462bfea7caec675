-- uses: export_layouts, export_records
SELECT file_id,
       coalesce(layout_problem,
                CASE WHEN bad > 0 THEN 'bad_record' WHEN len(other_names) > 0 THEN 'extra_column' ELSE 'ok' END
       ) AS verdict,
       CASE WHEN layout_problem = 'missing_column' THEN array_to_string(absent, ',') END AS missing_columns,
       coalesce(records, 0) AS record_count,
       CASE WHEN layout_problem IS NULL THEN coalesce(bad, 0) END AS bad_records
FROM export_layouts
LEFT JOIN (SELECT file_id, count(*) AS records, count(problem) AS bad FROM export_records GROUP BY ALL)
USING (file_id)
