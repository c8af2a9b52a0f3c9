SELECT seq AS cargo_seq, source_year, idcarga,
       CASE WHEN carga_geral_acondicionamento IS DISTINCT FROM 'Conteinerizada'
                THEN CASE WHEN i.item_count > 0 THEN 'items_ignored' END
            WHEN i.item_count IS NULL THEN 'no_items'
            WHEN total_weight IS NULL THEN 'item_weight_missing'
            WHEN vlpesocargabruta IS NULL THEN 'gross_missing'
            WHEN total_weight > vlpesocargabruta THEN 'net_over_gross' END AS problem,
       coalesce(i.item_count, 0) AS item_count, total_weight AS item_weight,
       vlpesocargabruta AS gross_weight
FROM typed_cargo LEFT JOIN container_totals i USING (source_year, idcarga)
WHERE problem IS NOT NULL
