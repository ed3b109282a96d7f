"""Validate job options before any processing starts."""

from __future__ import annotations

from collections.abc import Collection


def validate_choices(
    option_name: str, selected: Collection[str], allowed: Collection[str]
) -> None:
    """Raise a ValueError if `selected` is empty or contains a value that is not in `allowed`."""
    unknown = [name for name in selected if name not in allowed]
    if unknown or not selected:
        reason = (
            f"unknown {option_name} {', '.join(map(repr, unknown))}"
            if unknown
            else f"no {option_name} chosen"
        )
        raise ValueError(f"{reason}; choose from {', '.join(allowed)}")
