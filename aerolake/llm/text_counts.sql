-- uses: word_windows
WITH repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (SELECT * FROM word_windows WHERE place + 4 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
), split AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY doc_id) USING (doc_id)
