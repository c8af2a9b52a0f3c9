SELECT feed_id, source_year, dataset, base_url || '/txt/' || source_year || dataset || '.zip' AS url,
       source_year || dataset || '.zip' AS file_name
FROM (
    SELECT *, unnest([
        'Atracacao', 'Carga', 'CargaConteinerizada', 'TemposAtracacao', 'TaxaOcupacao',
        'CargaRegiao_Hidrovia_Rio'
    ]) AS dataset
    FROM (SELECT *, unnest([2017, 2018, 2019]) AS source_year FROM feeds)
)
