SELECT ano, mes, numero_atracacoes FROM monthly_measures
