SELECT seq, cdmercadoria FROM cargo_contents
