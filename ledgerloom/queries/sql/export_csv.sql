-- uses: export_layouts, validate_exports, readable_records
WITH lines AS (
    SELECT file_id, 1 AS sort_no, ['Date', 'Amount', 'Description'] || other_names AS cells
    FROM export_layouts JOIN validate_exports USING (file_id)
    WHERE bad_records = 0
    UNION ALL
    SELECT file_id, 1 + row_number() OVER (PARTITION BY file_id ORDER BY line_no),
           [txn_date::VARCHAR, amount::VARCHAR, description] || [fields[list_position(names, n)] FOR n IN other_names]
    FROM readable_records
)
SELECT file_id, sort_no,
       array_to_string([if(regexp_matches(c, '[,"\r\n]'), '"' || replace(c, '"', '""') || '"', coalesce(c, ''))
                        FOR c IN cells], ',') AS csv_text
FROM lines
