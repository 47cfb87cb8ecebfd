"""Credit-bureau features, loan default scoring and trip analytics on PySpark."""
