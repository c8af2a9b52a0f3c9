SELECT 'Ceará' AS localizacao, seq AS berthing_seq FROM typed_berthings WHERE sguf ILIKE 'CE'
UNION ALL
SELECT 'Nordeste', seq FROM typed_berthings WHERE regiao_geografica ILIKE 'Nordeste'
UNION ALL
SELECT 'Brasil', seq FROM typed_berthings
