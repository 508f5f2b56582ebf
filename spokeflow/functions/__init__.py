"""Column expressions for JSON, timestamps, coordinates and text. All run in the JVM, without Python UDFs."""
