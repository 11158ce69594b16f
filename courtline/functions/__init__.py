"""Column-expression helpers shared by the operators; all of them stay JVM-side."""
