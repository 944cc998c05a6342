"""Column expressions shared by batch and streaming jobs."""

__all__ = [
]
