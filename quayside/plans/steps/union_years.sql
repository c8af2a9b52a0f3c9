SELECT * FROM berthing_fact
