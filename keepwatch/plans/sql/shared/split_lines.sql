-- The non-empty export lines with their fields, null if the quoting is broken, and their file's column names.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM export_lines WHERE line != ''),
ended AS (SELECT *, if(is_header AND unicode(line) = 65279, line[2:], line) || ',' AS content FROM marked),
split AS (
    SELECT file_id, line_no, is_header,
        CASE WHEN regexp_full_match(content, '(("([^"]|"")*"|[^",]*),)+') THEN
            [if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
             FOR raw IN regexp_extract_all(content, '("([^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM ended)
SELECT split.*, header.fields AS names, coalesce(len(split.fields) > len(header.fields), true) AS is_malformed
FROM split JOIN split AS header ON header.file_id = split.file_id AND header.is_header
