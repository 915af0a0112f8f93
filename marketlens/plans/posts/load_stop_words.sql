-- In hexadecimal, keep the well-formed UTF-8 sequences and step over every other byte.
WITH sequences AS (
    SELECT regexp_extract_all(
               hex(line_bytes),
               '([0-7].|(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).[89AB].'
                   || '|(?:F0[9AB]|F[1-3][89AB]|F48).[89AB].[89AB].)|..',
               1) AS kept
    FROM stop_words
), lines AS (
    SELECT replace(decode(unhex(array_to_string(kept, ''))), chr(65533), '') AS line
    FROM sequences
)
SELECT DISTINCT lower(trim(line, ' ' || chr(9) || chr(13))) AS word
FROM lines
WHERE word <> ''
