-- Every record of the raw export in order, with its unquoted fields if it is well quoted.
WITH ordered AS (
    SELECT file_pos, row_number() OVER (ORDER BY file_pos) AS record_no,
        if(record_no = 1 AND starts_with(record_text, chr(65279)), record_text[2:], record_text)
            AS text
    FROM export_records
), cut AS (
    SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM ordered
)
SELECT file_pos, record_no, text,
    CASE WHEN text != '' AND array_to_string(pieces, ',') = text THEN
        list_transform(
            pieces,
            lambda piece: if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece)
        )
    END AS fields
FROM cut
