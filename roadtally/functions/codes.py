"""Commune-code and month normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities whose every commune is folded into one code: (code prefix, the one
# code under that prefix left alone, the city code). Paris, Lyon, Marseille.
CITY_RULES = (
    ("75", None, "75056"),
    ("69", "69000", "69123"),
    ("13", "13000", "13055"),
)

COMMUNE_CODE_WIDTH = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c, width: int = COMMUNE_CODE_WIDTH) -> Column:
    """Left-pad text with '0' to ``width`` like Python's ``str.zfill``.

    Longer text is left unchanged (``lpad`` would cut it) and a leading sign
    stays first: '-1' becomes '-0001'.
    """
    c = _col(c)
    signed = c.startswith("-") | c.startswith("+")
    return (F.when(F.length(c) >= width, c)
            .when(signed, F.concat(F.substring(c, 1, 1),
                                   F.lpad(F.substring(c, 2, width), width - 1, "0")))
            .otherwise(F.lpad(c, width, "0")))


def truncate_code(c, width: int = COMMUNE_CODE_WIDTH) -> Column:
    """The first ``width`` characters of a raw commune code."""
    return F.substring(_col(c), 1, width)


def regroup_commune(code, rules=CITY_RULES) -> Column:
    """Fold city communes into one code per city, else zero-pad.

    Rules apply in order; padding comes last, so '1305' becomes '13055'.
    """
    code = _col(code)
    expr = None
    for prefix, keep, city in rules:
        cond = code.startswith(prefix)
        if keep is not None:
            cond = cond & (code != keep)
        expr = F.when(cond, F.lit(city)) if expr is None else expr.when(cond, F.lit(city))
    padded = zero_pad(code)
    return padded if expr is None else expr.otherwise(padded)


def commune_insee(com, rules=CITY_RULES) -> Column:
    """Normalised commune code of a raw ``com`` value."""
    return regroup_commune(truncate_code(com), rules)


def month_number(mois) -> Column:
    """The month as an integer when the text, trimmed of spaces, is one.

    Anything else ('janv', 'N/A', '', NULL, '1.0') gives NULL instead of an
    error, so invalid months are dropped rather than failing the job.
    """
    t = F.trim(_col(mois))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def valid_month(mois) -> Column:
    """True when the month text reads as an integer from 1 to 12."""
    m = month_number(mois)
    return m.isNotNull() & m.between(1, 12)


def month_label(month_int) -> Column:
    """Two-digit month text ('01' ... '12') of an integer month."""
    return F.lpad(_col(month_int).cast("string"), 2, "0")


def is_month_folder(label) -> Column:
    """True for a folder label made only of ASCII digits."""
    return _col(label).rlike(r"^[0-9]+$")
