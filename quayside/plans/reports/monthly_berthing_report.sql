SELECT *, row_number() OVER (
    ORDER BY ano, CASE WHEN regexp_full_match(mes, '[0-9]+') THEN TRY_CAST(mes AS HUGEINT) END NULLS FIRST,
             mes NULLS FIRST, numero_atracacoes, localizacao
) AS row_no
FROM report_by_union
ORDER BY row_no
