SELECT * FROM ({{nested_split}}) WHERE subset IN ('train', 'test')
