"""Column expressions on transfers. All are made of built-in functions, and so run inside the JVM."""
