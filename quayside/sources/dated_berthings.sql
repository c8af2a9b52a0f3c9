SELECT b.*, arrival.moment AS arrived_at, berthing.moment AS berthed_at, leaving.moment AS left_at
FROM typed_berthings b
LEFT JOIN moment_values arrival ON arrival.text = data_chegada
LEFT JOIN moment_values berthing ON berthing.text = data_atracacao
LEFT JOIN moment_values leaving ON leaving.text = data_desatracacao
