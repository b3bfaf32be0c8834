"""Column expressions. All of them are Spark built-ins and run in the JVM."""
