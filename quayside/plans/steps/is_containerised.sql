SELECT seq, carga_geral_acondicionamento,
       coalesce(carga_geral_acondicionamento = 'Conteinerizada', false) AS is_containerised
FROM typed_cargo
