FROM ratings WHERE rating IS NULL OR rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
