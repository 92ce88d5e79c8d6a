"""Film ETL jobs. They take DataFrames and targets, and are independent of source locations."""
