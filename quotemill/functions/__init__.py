"""Column functions that build native Spark expressions, evaluated in the JVM."""
