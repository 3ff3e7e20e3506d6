"""Plans: the cleaning, staging, reporting, quality and activity computations over DataFrames."""
