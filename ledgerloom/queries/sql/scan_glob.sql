WITH patterns AS (
    SELECT DISTINCT glob_pattern, string_split(replace(glob_pattern, '\', '\\'), '/') AS wanted
    FROM overlap_searches
), matches AS (
    SELECT glob_pattern, file_id, file_path
    FROM patterns
    JOIN (SELECT *, string_split(file_path, '/') AS parts FROM statement_files)
      ON len(wanted) = len(parts) AND file_path GLOB replace(glob_pattern, '\', '\\')
    WHERE list_bool_and([(p GLOB wanted[i]) AND (p NOT LIKE '.%' OR wanted[i] LIKE '.%') FOR p, i IN parts])
)
SELECT search_id, file_id, file_path FROM overlap_searches LEFT JOIN matches USING (glob_pattern)
