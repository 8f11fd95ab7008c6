"""Column expressions that clean and cast raw values. All run in the JVM, without Python UDFs."""
