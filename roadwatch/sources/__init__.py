"""Reading gateway text and report tables; writing result files and tables."""

__all__ = [
]
