"""Column expressions for the rules of the domain. All are built-in functions, so they run inside the JVM."""
