"""Column expressions used across operators. All run inside the JVM."""
