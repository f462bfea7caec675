-- uses: export_records, validate_exports
SELECT export_records.*, verdict = 'ok' AS is_importable
FROM export_records JOIN validate_exports USING (file_id)
WHERE bad_records = 0
