SELECT seq, name, '高版本' AS label FROM person_records WHERE tag IS NULL OR NOT contains(tag, '1')
