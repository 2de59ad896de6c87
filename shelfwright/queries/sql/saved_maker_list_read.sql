WITH below_header AS (
    SELECT * FROM list_fields
    WHERE list_kind = 'maker_list' AND field_no = 1
    QUALIFY row_number() OVER (PARTITION BY process_no ORDER BY line_id) > 1
)
SELECT line_id, process_no,
    row_number() OVER (PARTITION BY process_no ORDER BY line_id) - 1 AS position, entry AS maker
FROM below_header
WHERE entry <> ''
