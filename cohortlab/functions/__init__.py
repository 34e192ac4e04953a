"""Column expressions that are evaluated entirely in the JVM."""
