"""Validation of a setting against its allowed values."""

from collections.abc import Collection


def require_choice(setting_name: str, value: str, choices: Collection[str]) -> None:
    """Raise a ``ValueError`` listing the allowed values if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(f"Unknown {setting_name} {value!r}; known are {list(choices)}")
