"""Column expressions shared by the analytics; all run inside the JVM."""

__all__ = [
]
