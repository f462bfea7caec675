-- uses: sound_sidecars
-- Every export with its header's names after renaming, null where a column was replaced.
WITH RECURSIVE headers AS (
    SELECT file_id, ledger_name, received_at, renames, coalesce(date_format, '%Y-%m-%d') AS date_format,
           coalesce(given_sidecar_id, sibling_sidecar_id) IS NOT NULL AND renames IS NULL AS is_broken,
           nullif(regexp_replace(header_text, '^\x{FEFF}', ''), '') || ',' AS terminated,
           regexp_extract_all(terminated, '("([^"]|"")*"|[^,"\r\n]*),') AS pieces,
           CASE WHEN array_to_string(pieces, '') = terminated
                THEN [if(p LIKE '"%', replace(p[2:-3], '""', '"'), p[:-2]) FOR p IN pieces] END AS fields
    FROM export_files
    LEFT JOIN sound_sidecars ON sidecar_id = coalesce(given_sidecar_id, sibling_sidecar_id)
), renamed AS (
    SELECT file_id, coalesce(renames, []) AS todo,
           [if(list_contains(fields[i + 1:], f), NULL, f) FOR f, i IN fields] AS names
    FROM headers
    UNION ALL
    SELECT file_id, todo[2:],
           if(list_contains(names, todo[1].source),
              [if(n = todo[1].source, todo[1].name, nullif(n, todo[1].name)) FOR n IN names], names)
    FROM renamed
    WHERE len(todo) > 0
)
SELECT file_id, ledger_name, received_at, date_format, names,
       [n FOR n IN ['Date', 'Amount', 'Description'] IF NOT list_contains(names, n)] AS absent,
       [n FOR n IN names IF n NOT IN ('Date', 'Amount', 'Description')] AS other_names,
       CASE WHEN is_broken THEN 'bad_sidecar' WHEN names IS NULL THEN 'bad_header'
            WHEN len(absent) > 0 THEN 'missing_column' END AS layout_problem
FROM headers JOIN renamed USING (file_id)
WHERE len(todo) = 0
