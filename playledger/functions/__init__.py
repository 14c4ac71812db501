"""Column expressions shared by all jobs. All use Spark built-ins and run entirely in the JVM."""
