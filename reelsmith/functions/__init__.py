"""Column expressions that use only Spark built-in functions and therefore run entirely in the JVM."""
