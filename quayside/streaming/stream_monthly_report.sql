SELECT * FROM report_by_union
