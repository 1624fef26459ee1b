SELECT * FROM ({{cleaned_rows}}) AS c
