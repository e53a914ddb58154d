SELECT batch_id, ts, city, temperature FROM archived_readings WHERE city = 'Varnholm'
