"""Column-level rules shared by the operators (JVM-side expressions)."""
