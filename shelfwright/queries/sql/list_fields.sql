-- Every field of every list line, unquoted, with its place in the line.
WITH split AS (
    SELECT *, regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1) AS fields
    FROM checkpoint_lines
), fields AS (
    SELECT line_id, process_no, list_kind, unnest(fields) AS field,
        generate_subscripts(fields, 1)::INTEGER AS field_no
    FROM split
)
SELECT line_id, field_no, process_no, list_kind,
    replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
        || regexp_replace(field, '^"(?:[^"]|"")*"?', '') AS entry
FROM fields
