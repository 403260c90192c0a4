SELECT seq, name, age, tag FROM person_records
