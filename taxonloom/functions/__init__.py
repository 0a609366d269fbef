"""Row-level column expressions that run in the JVM."""
