SELECT file_name, count(*) FILTER (WHERE raw_line IS NULL) AS good_lines,
       count(*) FILTER (WHERE raw_line IS NOT NULL) AS malformed_lines
FROM ({{load_raw_csv}}) AS p
GROUP BY file_name
