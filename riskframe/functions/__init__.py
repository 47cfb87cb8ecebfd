"""Column expressions for strict parsing, array aggregation and statistics, all evaluated in the JVM."""
