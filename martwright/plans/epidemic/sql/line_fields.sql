-- Each line with its unquoted fields, which are null if it is badly quoted.
SELECT file_name, line_no, line,
       CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
    FROM report_lines
)
