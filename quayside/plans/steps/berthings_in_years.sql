SELECT * FROM berthing_fact WHERE ano BETWEEN 2018 AND 2019
