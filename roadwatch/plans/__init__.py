"""End-to-end batch runs that read reports or text and write the result files."""

__all__ = [
]
