"""Column expressions. Each takes and returns a ``Column`` and is NULL-safe."""
