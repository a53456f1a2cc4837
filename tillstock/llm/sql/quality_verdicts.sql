-- Every rule is applied to every document, in no particular order.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word, 1) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS covered_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Za-z]|[^\x00-\x7F]')) AS n_letters,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered_words, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND 100 * n_dup_lines <= 50 * n_lines
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * n_capitals <= 50 * n_letters
           AND 100 * n_letters >= 60 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measures
