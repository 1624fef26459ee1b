SELECT * FROM ({{survivor_rows}}) AS s
