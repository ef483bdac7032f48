"""Exceptions that abort a job."""


class ConfigError(ValueError):
    """Raised when the feed configuration or session settings are invalid."""


class IntegrityError(RuntimeError):
    """Raised when data violates a constraint that must hold before publishing."""
