-- The fields of every data line beside its file's header names. Both are null on a malformed line.
WITH files AS (
    SELECT file_name,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM files
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^,"]*))+')
                THEN [CASE WHEN f LIKE ',"%' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
                      FOR f IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,"]*)')]
           END AS fields
    FROM lines
)
SELECT body.file_name, body.line_no,
       CASE WHEN len(head.fields) = len(body.fields) THEN head.fields END AS names,
       CASE WHEN len(head.fields) = len(body.fields) THEN body.fields END AS fields
FROM split AS body
JOIN split AS head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no > 1 AND body.line <> ''
