"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage code generation and reach
the Parquet scan as pushed filters where Spark can push them. Label tests are exact and follow
SQL three-valued logic: a NULL label passes no test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import schema

# A plate-state code that reads as a number once surrounding white space is removed:
# optional sign, digits with an optional fractional part, or a bare fractional part.
NUMERIC_CODE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INT32_MAX = 2147483647


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value with leading and trailing white space removed."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_numeric_code(c: str | Column) -> Column:
    """True when the text reads as a number whose whole part fits a 32-bit integer.

    ``'98'``, ``'00'``, ``'1.5'``, ``' 7'`` and ``'-3'`` are numeric; ``'TX'`` and ``'1e2'`` are not.
    NULL gives NULL. The fractional part is ignored when checking the range, as a lenient
    string-to-integer cast truncates it.
    """
    t = trimmed(c)
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), "^0+", "")
    whole = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    limit = F.when(t.startswith("-"), F.lit(_INT32_MAX + 1)).otherwise(F.lit(_INT32_MAX))
    return t.rlike(NUMERIC_CODE_PATTERN) & (F.length(digits) <= 10) & (whole <= limit)


def is_not_numeric_code(c: str | Column) -> Column:
    """Keeps text codes and NULL; drops numeric codes."""
    return ~F.coalesce(is_numeric_code(c), F.lit(False))


def is_car(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """A body style counts as a car when it contains ``CAR`` or is a sport utility vehicle."""
    b = col(body_style)
    return b.contains(schema.CAR_TEXT) | (b == schema.SUV_STYLE)


def mentions_alcohol() -> Column:
    """Either of the first two contributing factors names alcohol (upper case only)."""
    return F.col("CONTRIB_FACTR_1_ID").contains(schema.ALCOHOL_TEXT) | F.col(
        "CONTRIB_FACTR_2_ID"
    ).contains(schema.ALCOHOL_TEXT)


def has_valid_licence() -> Column:
    return F.col("DRVR_LIC_TYPE_ID").isin(*schema.VALID_LICENCE_TYPES)


def is_speeding(charge: str | Column = "CHARGE") -> Column:
    return col(charge).contains(schema.SPEED_TEXT)


def is_severely_damaged() -> Column:
    return F.col("VEH_DMAG_SCL_1_ID").isin(*schema.SEVERE_DAMAGE_SCALES) | F.col(
        "VEH_DMAG_SCL_2_ID"
    ).isin(*schema.SEVERE_DAMAGE_SCALES)


def is_insured_severe_car() -> Column:
    """One unit row that is a badly damaged car with proof of liability insurance."""
    return (
        is_severely_damaged()
        & is_car()
        & (F.col("FIN_RESP_TYPE_ID") == schema.LIABILITY_INSURANCE)
    )


def is_killed_male() -> Column:
    return (F.col("PRSN_GNDR_ID") == schema.MALE) & (F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)


def is_killed_driver() -> Column:
    return (F.col("PRSN_TYPE_ID") == schema.DRIVER) & (F.col("PRSN_INJRY_SEV_ID") == schema.KILLED)


def is_known_make(make: str | Column = "VEH_MAKE_ID") -> Column:
    """Make is present and not the ``NA`` sentinel (NULL fails)."""
    return col(make) != schema.NOT_AVAILABLE


def is_named_state(state: str | Column = "DRVR_LIC_STATE_ID") -> Column:
    return ~col(state).isin(*schema.STATE_SENTINELS)


def is_reported_body_style(style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    return ~col(style).isin(*schema.BODY_STYLE_SENTINELS)


def is_reported_ethnicity(eth: str | Column = "PRSN_ETHNICITY_ID") -> Column:
    return ~col(eth).isin(*schema.ETHNICITY_SENTINELS)


def is_listed_colour(colour: str | Column = "VEH_COLOR_ID") -> Column:
    """A colour code that may be ranked: not NULL and not ``NA``."""
    return col(colour) != schema.NOT_AVAILABLE


def is_unlisted_colour(colour: str | Column = "VEH_COLOR_ID") -> Column:
    """The complement of :func:`is_listed_colour`, true (never NULL) for a NULL colour."""
    return col(colour).isNull() | (col(colour) == schema.NOT_AVAILABLE)


def numeric_code_sql(x: str) -> str:
    """The same numeric-code test as SQL text, for engines with RE2-style regular expressions."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    digits = f"ltrim(regexp_extract({t}, '^[+-]?([0-9]*)', 1), '0')"
    whole = f"(CASE WHEN {digits} = '' THEN 0 ELSE TRY_CAST({digits} AS BIGINT) END)"
    limit = f"(CASE WHEN starts_with({t}, '-') THEN {_INT32_MAX + 1} ELSE {_INT32_MAX} END)"
    return (
        f"(regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
        f" AND length({digits}) <= 10 AND {whole} <= {limit})"
    )
