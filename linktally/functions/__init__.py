"""Column expressions that use only built-in Spark functions. Most take input column names as arguments."""
