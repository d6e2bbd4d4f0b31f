"""DataFrame -> DataFrame operators.  Each works on batch DataFrames and,
where Spark allows the same plan, on streaming DataFrames too."""
