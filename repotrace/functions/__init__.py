"""Column expressions shared by the data products. All are JVM-side built-ins."""
