SELECT row_no, ano, mes, numero_atracacoes, localizacao FROM monthly_berthing_report
