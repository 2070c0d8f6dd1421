"""Column expressions for numbers, timestamps and text. All of them run inside the JVM."""
