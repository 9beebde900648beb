"""Column expressions that run natively in the JVM, in both batch and streaming queries."""
