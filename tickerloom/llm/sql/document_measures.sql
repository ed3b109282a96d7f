-- The measures and base verdict of every row of documents, in DuckDB.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS 7 PRECEDING) AS gram FROM words
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(gram) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, gram) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS repeats
    FROM (SELECT row_no, unnest(generate_series(place - 7, place)) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
