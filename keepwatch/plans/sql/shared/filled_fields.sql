-- Every field of a well-formed data line that is not a word for null, under the first column of its name.
SELECT file_id, line_no, names[place] AS column_name, fields[place] AS field,
    regexp_full_match(field, ' *[+-]?[0-9]+ *') AS is_integer,
    regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number
FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM {{split_lines}} WHERE NOT is_header AND NOT is_malformed)
WHERE place = list_position(names, names[place])
    AND fields[place] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'None', 'NULL', 'null')
