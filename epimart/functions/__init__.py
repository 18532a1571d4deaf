"""Column expressions for text, numbers and calendars. All of them run inside the JVM."""
