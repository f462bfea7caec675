WITH RECURSIVE trimmed AS (
    SELECT line_no, regexp_replace(line_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS path
    FROM manifest_lines
), walk AS (
    SELECT line_no, []::VARCHAR[] AS kept,
           string_split(if(path LIKE '/%', path, '/books/history/' || path), '/') AS ahead
    FROM trimmed
    WHERE path <> ''
    UNION ALL
    SELECT line_no,
           CASE WHEN ahead[1] IN ('', '.') THEN kept
                WHEN ahead[1] = '..' THEN kept[:-2]
                ELSE list_append(kept, ahead[1]) END,
           ahead[2:]
    FROM walk
    WHERE len(ahead) > 0
), named AS (
    SELECT line_no, '/' || coalesce(array_to_string(kept, '/'), '') AS file_path
    FROM walk
    WHERE len(ahead) = 0
)
SELECT line_no, file_path, file_id,
       CASE WHEN file_id IS NOT NULL THEN count(file_id) OVER (ORDER BY line_no) END AS sort_no
FROM named LEFT JOIN balance_files USING (file_path)
