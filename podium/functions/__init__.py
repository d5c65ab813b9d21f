"""Column expressions for text, records, time and scoring; all of them run inside the JVM."""
