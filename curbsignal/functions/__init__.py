"""Row-level column expressions that run natively in the JVM and are safe to use in streaming queries."""
