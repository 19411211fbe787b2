WITH compared AS (
    SELECT f.file_id, f.dataset, l.line_text,
           [translate(trim(n, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR n IN string_split(l.line_text, d.column_delimiter)] AS found,
           [translate(trim(n, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR n IN d.column_names] AS declared
    FROM raw_files f
    LEFT JOIN raw_lines l ON l.file_id = f.file_id AND l.line_no = 1
    LEFT JOIN dataset_definitions d ON d.dataset = f.dataset
)
SELECT file_id, dataset,
       CASE WHEN coalesce(line_text, '') = '' THEN 'no_header'
            WHEN coalesce(len(declared), 0) = 0 THEN 'undeclared'
            WHEN found = declared THEN 'ok'
            WHEN list_sort(found) = list_sort(declared) THEN 'reordered'
            ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN list_aggregate(
           list_sort(list_distinct([n FOR n IN declared IF NOT list_contains(found, n)])),
           'string_agg', ',') END AS missing_columns,
       CASE WHEN status = 'different' THEN list_aggregate(
           list_sort(list_distinct([n FOR n IN found IF NOT list_contains(declared, n)])),
           'string_agg', ',') END AS extra_columns
FROM compared
