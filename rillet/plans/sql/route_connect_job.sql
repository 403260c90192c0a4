SELECT seq, CASE WHEN contains(tag, '1') THEN '低版本' ELSE '高版本' END AS route, 'name is :' || coalesce(name, 'null') || ' tag is :' || CASE WHEN contains(tag, '1') THEN tag ELSE '高版本' END AS line FROM person_records
