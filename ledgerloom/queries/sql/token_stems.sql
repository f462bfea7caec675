-- uses: description_tokens
-- Porter's rules as regular expressions. A consonant y is spelled Y while they run.
WITH marked AS MATERIALIZED (
    SELECT token, list_reduce(string_split(token, ''),
                              lambda done, c: done || if(c = 'y' AND regexp_matches(done, '(^|[aeiouy])$'), 'Y', c),
                              '') AS w
    FROM (SELECT DISTINCT unnest(kept) AS token FROM description_tokens)
), plurals AS MATERIALIZED (
    SELECT token, CASE WHEN w LIKE '_ies' THEN w[:-2] WHEN w LIKE '%sses' OR w LIKE '%ies' THEN w[:-3]
                       ELSE regexp_replace(w, '([^s])s$', '\1') END AS w
    FROM marked
), participles AS MATERIALIZED (
    SELECT token, regexp_extract(p.w, '^(.*[aeiouy].*)(ed|ing)$', 1) AS base,
           CASE WHEN p.w LIKE '_ied' THEN p.w[:-2] WHEN p.w LIKE '%ied' THEN p.w[:-3]
                WHEN p.w LIKE '%eed' THEN regexp_replace(p.w, '([aeiouy][^aeiouy].*ee)d$', '\1')
                WHEN base = '' THEN p.w
                WHEN regexp_matches(base, '(at|bl|iz)$') THEN base || 'e'
                WHEN lower(base[-1]) = lower(base[-2]) AND regexp_matches(base, '[^aeiouylsz]$') THEN base[:-2]
                WHEN regexp_full_match(base, '[^aeiouy]+[aeiouy][^aeiouywxY]|[aeiou][^aeiouy]') THEN base || 'e'
                ELSE base END AS w
    FROM plurals p
), final_y AS MATERIALIZED (
    SELECT token, regexp_replace(regexp_replace(w, '(.[^aeiouy])y$', '\1i'), '([aeiouy][^aeiouy].*al)li$', '\1') AS w
    FROM participles
), double_suffixes AS MATERIALIZED (
    SELECT token,
           regexp_extract(p.w, '(ational|tional|enci|anci|izer|bli|entli|eli|ousli|ization|ation|ator|alism|'
                               || 'iveness|fulness|ousness|aliti|iviti|biliti|fulli)$') AS suffix,
           p.w[:len(p.w) - len(suffix)] AS base,
           CASE WHEN regexp_matches(p.w, '[aeiouy].*logi$') THEN p.w[:-2]
                WHEN suffix = '' OR NOT regexp_matches(base, '[aeiouy][^aeiouy]') THEN p.w
                WHEN suffix IN ('ational', 'ation', 'ator') THEN base || 'ate'
                WHEN suffix IN ('enci', 'anci', 'bli') THEN p.w[:-2] || 'e'
                WHEN suffix IN ('izer', 'ization', 'iviti') THEN base || suffix[:2] || 'e'
                WHEN suffix IN ('alism', 'aliti') THEN base || 'al'
                WHEN suffix = 'biliti' THEN base || 'ble'
                ELSE regexp_replace(p.w, '(al|li|ness)$', '') END AS w
    FROM final_y p
), single_suffixes AS MATERIALIZED (
    SELECT token,
           regexp_replace(w, '([aeiouy][^aeiouy].*)(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2\3') AS w
    FROM double_suffixes
), endings AS MATERIALIZED (
    SELECT token,
           regexp_replace(
               p.w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1'
           ) AS base,
           if(regexp_matches(base, '([aeiouy][^aeiouy].*){2}'), base, p.w) AS w
    FROM single_suffixes p
), final_e AS MATERIALIZED (
    SELECT token,
           if(regexp_matches(w, '[aeiouy][^aeiouy].*e$')
              AND NOT regexp_full_match(w, '([^aeiouy]+[aeiouy][^aeiouywxY]|[aeiou][^aeiouy])e'), w[:-2], w) AS w
    FROM endings
)
SELECT token,
       CASE WHEN len(token) <= 2 OR token IN ('sky', 'news', 'howe', 'proceed', 'exceed', 'succeed') THEN token
            WHEN regexp_full_match(token, '(inning|outing|canning)s?') THEN rtrim(token, 's')
            WHEN token IN ('dying', 'lying', 'tying') THEN token[1] || 'ie'
            WHEN token = 'skies' THEN 'sky'
            ELSE replace(if(w LIKE '%ll' AND regexp_matches(w, '([aeiouy][^aeiouy].*){2}'), w[:-2], w), 'Y', 'y')
       END AS stem
FROM final_e
