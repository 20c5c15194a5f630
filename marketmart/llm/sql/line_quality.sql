WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
numbered_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
),
windows AS (
    SELECT doc_id, position,
           list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM numbered_words
),
repeated_windows AS (
    SELECT doc_id, position FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS n_repeat_words FROM repeated_windows, range(8) steps(step) GROUP BY ALL
),
text_lines AS (
    SELECT doc_id, source, content, line,
           regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g') AS normalized
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line FROM texts)
),
counted_lines AS (
    SELECT *,
           count(DISTINCT content) OVER (PARTITION BY source, normalized) AS with_line,
           count(DISTINCT content) FILTER (normalized != '') OVER (PARTITION BY source) AS of_host,
           normalized != '' AND with_line > 4 AND (with_line > 0.01 * of_host OR with_line > 100) AS is_removed
    FROM text_lines
),
line_totals AS (
    SELECT doc_id,
           count(*) FILTER (regexp_matches(line, '[^\x20\x09-\x0D]'))
               - count(DISTINCT line) FILTER (regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_dup_lines,
           count(*) FILTER (is_removed) AS n_removed_lines,
           coalesce(sum(length(normalized)) FILTER (is_removed) / sum(length(normalized)), 0) AS removed_share
    FROM counted_lines
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines,
       coalesce(r.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(r.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed AND removed_share <= 0.5 AS kept,
       n_removed_lines,
       removed_share
FROM texts
JOIN line_totals USING (doc_id)
LEFT JOIN repeats r USING (doc_id)
