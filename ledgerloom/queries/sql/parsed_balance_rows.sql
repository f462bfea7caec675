-- Every balance row with the values of its texts, and which of them are malformed.
SELECT *,
       balance_date IS NULL AND coalesce(trim(date_text, ' '), '') <> '' AS bad_date,
       amount IS NULL AND coalesce(trim(amount_text, ' '), '') <> '' AS bad_amount
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, ' *\d{4}-\d\d?-\d\d? *')
                 AND trim(date_text) NOT LIKE '0000%'
                THEN try_cast(trim(date_text) AS DATE) END AS balance_date,
           CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d\d?)? *')
                 AND NOT regexp_matches(replace(amount_text, ',', ''), '\d{17}')
                THEN try_cast(replace(amount_text, ',', '') AS DECIMAL(18, 2)) END AS amount
    FROM balance_rows
)
