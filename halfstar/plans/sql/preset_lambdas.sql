CAST([2.4, 4.9, 0, 2.2, 0] AS DOUBLE[])
