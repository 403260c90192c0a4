SELECT seq, {'name': name, 'age': age, 'ts_ms': ts_ms, 'tag': tag} AS record, name FROM person_records
