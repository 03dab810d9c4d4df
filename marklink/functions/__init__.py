"""Column expressions over profile text and token arrays, evaluated in the JVM."""
