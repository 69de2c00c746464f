"""Column rules for station addresses (``areaEN``) and province names.

An address reads ``Sub-district X, District Y, Province``. The station's
label is its first two pieces and the province its third, cleaned by a fixed
list of literal replacements so that it can be matched against the province
tab by exact equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_SEPARATOR = ", "

# Literal, case-sensitive replacements applied in this order to the province
# piece of an address: (text to find, replacement).
PROVINCE_REPLACEMENTS: tuple[tuple[str, str], ...] = (
    (" Province", ""),
    ("Chang Wat ", ""),
    ("Samut Prakan\u00a0", "Samut Prakan"),
    ("Chon Buri", "Chon buri"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_tokens(c: Column | str) -> Column:
    """Pieces of an address split on comma-space; NULL stays NULL."""
    # The separator holds no regex metacharacters, so it is its own pattern.
    return F.split(_col(c), ADDRESS_SEPARATOR)


def station_label(tokens: Column) -> Column:
    """First two pieces rejoined, or NULL with fewer than three pieces."""
    return F.when(
        F.size(tokens) >= 3,
        F.concat(F.get(tokens, 0), F.lit(ADDRESS_SEPARATOR), F.get(tokens, 1)),
    )


def raw_province(tokens: Column, index: int = 2) -> Column:
    """The province piece less trailing ASCII spaces (a no-break space stays)."""
    return F.when(F.size(tokens) >= 3, F.rtrim(F.get(tokens, index)))


def clean_province_name(
    c: Column | str,
    replacements: tuple[tuple[str, str], ...] = PROVINCE_REPLACEMENTS,
) -> Column:
    """Apply the literal replacements in order."""
    out = _col(c)
    for find, repl in replacements:
        out = F.replace(out, F.lit(find), F.lit(repl))
    return out
