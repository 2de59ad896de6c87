SELECT ingest_seq, jan, maker, part_no,
    CASE WHEN jan = '0000000000000' THEN 'no_digits'
        WHEN length(jan) > 14 THEN 'too_long'
        WHEN length(regexp_extract(regexp_replace(written, '[ 　\r\n]', '', 'g'), '[0-9]+')) < 8
            THEN 'too_short'
        WHEN list_dot_product(string_split(lpad(jan, 14, '0'), '')::DOUBLE[],
            [3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1]) % 10 <> 0 THEN 'wrong_check_digit'
    END AS problem
FROM records_clean JOIN (SELECT ingest_seq, jan AS written FROM raw_records) USING (ingest_seq)
WHERE problem IS NOT NULL
