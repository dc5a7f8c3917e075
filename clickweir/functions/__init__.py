"""Column expressions shared by every job. All of them are Spark built-ins and run in the JVM."""
