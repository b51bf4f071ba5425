-- The days that have a delivered file.
SELECT
    TRY_CAST(regexp_extract(file_name, 'ais-(\d{4}-\d\d-\d\d)', 1) AS DATE) AS file_date,
    count(DISTINCT file_name) AS files,
    count(*) AS lines
FROM ais_csv_lines
WHERE file_date IS NOT NULL
GROUP BY file_date
