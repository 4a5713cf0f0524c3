"""Column expressions that parse text, numbers, dates and JSON inside the JVM."""
