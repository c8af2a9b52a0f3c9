SELECT seq, vlpesocargabruta, peso_liquido FROM cargo_contents
