SELECT * FROM cargo_fact
