"""Column expressions shared by the operators, built from Spark built-ins and Arrow UDF fallbacks for JSON."""
