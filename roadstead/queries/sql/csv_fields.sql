-- Each data line of the delivered files, with its fields by header name.
WITH tokenized AS (
    SELECT
        *,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_quoted,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
            lambda token: if(token LIKE '"%', replace(token[2:-2], '""', '"'), token)
        ) AS fields
    FROM ais_csv_lines
),
headers AS (
    SELECT * FROM tokenized QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT
    data.file_name,
    data.line_no,
    data.line,
    data.well_quoted AND len(data.fields) = len(headers.fields) AS well_formed,
    data.fields,
    headers.fields AS names
FROM tokenized AS data
JOIN headers USING (file_name)
WHERE data.line NOT IN ('', headers.line)
