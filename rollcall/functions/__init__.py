"""Column expressions that use only built-in Spark functions evaluated in the JVM."""
