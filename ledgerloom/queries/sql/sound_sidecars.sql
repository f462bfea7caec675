-- The sidecars that are not broken, with their entries and date format.
WITH shaped AS (
    SELECT sidecar_id, json_extract(doc, '$.columns[*]') AS entries
    FROM (SELECT sidecar_id, try_cast(json_text AS JSON) AS doc FROM sidecars)
    WHERE json_type(doc, '$.columns') = 'ARRAY'
), dated AS (
    SELECT sidecar_id, [{'name': e ->> 'name', 'source': e ->> 'source'} FOR e IN entries] AS renames,
           coalesce([e ->> 'format' FOR e IN entries IF (e ->> 'name') = 'Date'][-1], '%Y-%m-%d') AS date_format
    FROM shaped
    WHERE len(entries) = len([
        e FOR e IN entries
        IF json_type(e, '$.name') = 'VARCHAR' AND json_type(e, '$.source') = 'VARCHAR'
           AND coalesce(json_type(e, '$.format'), 'NULL') IN ('VARCHAR', 'NULL')
    ])
)
SELECT *
FROM dated
WHERE len(string_split(date_format, '%')) = 4 AND regexp_matches(date_format, '%[Yy]')
  AND regexp_matches(date_format, '%[mb]') AND regexp_matches(date_format, '%d')
