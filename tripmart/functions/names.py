"""Column name normalization for landed feeds."""

from __future__ import annotations

import re

_ACRONYM_THEN_WORD = re.compile(r"([A-Z]+)([A-Z][a-z])")
_LOWER_THEN_UPPER = re.compile(r"([a-z0-9])([A-Z])")
_NON_WORD = re.compile(r"[^0-9a-zA-Z_]+")


def snake_case(name: str) -> str:
    """'VendorID' -> 'vendor_id', 'PULocationID' -> 'pu_location_id',
    'Airport_fee' -> 'airport_fee'; snake_case names pass unchanged."""
    s = _NON_WORD.sub("_", name.strip())
    s = _ACRONYM_THEN_WORD.sub(r"\1_\2", s)
    s = _LOWER_THEN_UPPER.sub(r"\1_\2", s)
    s = re.sub(r"_+", "_", s)
    return s.lower()


def normalized_names(names: list[str], given: dict[str, str] | None = None) -> list[str]:
    """snake_case every name but those with a name in `given`; two names that collide
    are an error."""
    out = [(given or {}).get(n) or snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both normalize to {new!r}"
            )
        seen[new] = original
    return out
