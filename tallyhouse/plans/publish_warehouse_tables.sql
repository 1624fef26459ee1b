SELECT * FROM ({{stage_row_counts}}) AS s
