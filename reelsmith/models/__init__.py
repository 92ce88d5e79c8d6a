"""Jobs that train models on the film data. Model parameters are stored in tables or as a few coefficients."""
