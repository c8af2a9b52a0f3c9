SELECT * FROM berthing_fact WHERE sguf ILIKE 'CE'
