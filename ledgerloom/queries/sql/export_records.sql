-- uses: export_layouts
-- Every record with its fields, its values and its first fault.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"\r\n]*),') AS pieces,
           CASE WHEN array_to_string(pieces, '') = line_text || ','
                THEN [if(p LIKE '"%', replace(p[2:-3], '""', '"'), p[:-2]) FOR p IN pieces] END AS fields
    FROM export_lines JOIN export_layouts USING (file_id)
    WHERE line_text <> ''
), texts AS MATERIALIZED (
    SELECT *, trim(fields[list_position(names, 'Date')], ' ') AS date_text,
           trim(fields[list_position(names, 'Amount')], ' ') AS amount_text
    FROM split
), date_shapes AS (
    SELECT date_format, regexp_extract_all(date_format, '(?s)%?.') AS tokens,
           [translate(t, 'Yb', 'ym') FOR t IN tokens IF t[1] = '%'] AS roles,
           '^' || array_to_string([
               CASE WHEN t = '%Y' THEN '(\d{4})' WHEN t = '%b' THEN '([A-Za-z]{3})'
                    WHEN t[1] <> '%' THEN regexp_escape(t)
                    WHEN t = '%y' OR tokens[i - 1][1] = '%' OR tokens[i + 1][1] = '%' THEN '(\d\d)'
                    ELSE '(\d\d?)' END
               FOR t, i IN tokens], '') || '$' AS shape
    FROM (SELECT DISTINCT date_format FROM export_layouts)
), date_parts AS (
    SELECT date_format, date_text,
           [[regexp_extract(date_text, shape, 1), regexp_extract(date_text, shape, 2),
             regexp_extract(date_text, shape, 3)][list_position(roles, r)] FOR r IN ['%y', '%m', '%d']] AS ymd
    FROM (SELECT DISTINCT date_format, date_text FROM texts) JOIN date_shapes USING (date_format)
), dates AS (
    SELECT date_format, date_text,
           if(len(ymd[1]) = 4, '', if(ymd[1] >= '69', '19', '20')) || array_to_string(ymd, ' ') AS spelled,
           try_strptime(spelled, ['%Y %m %d', '%Y %b %d'])::DATE AS txn_date
    FROM date_parts
    WHERE ymd[1] NOT IN ('', '0000')
)
SELECT file_id, line_no, line_text, ledger_name, received_at, names, other_names, layout_problem, fields, txn_date,
       CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d\d?)?')
             AND NOT regexp_matches(replace(amount_text, ',', ''), '\d{17}')
            THEN try_cast(replace(amount_text, ',', '') AS DECIMAL(18, 2)) END AS amount,
       nullif(fields[list_position(names, 'Description')], '') AS description,
       CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN txn_date IS NULL AND date_text <> '' THEN 'date'
            WHEN amount IS NULL AND amount_text <> '' THEN 'amount' END AS problem
FROM texts LEFT JOIN dates USING (date_format, date_text)
