"""Statistical and machine learning models. Fitting runs Spark jobs and returns the results as DataFrames."""
