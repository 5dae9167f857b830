"""User segments: age bands, occupation names and state names.

The age column holds a range code (1, 18, 25, ...) for most users, but both
band schemes read it as an age in years, with inclusive bounds, so code 1
lands in the youngest band and codes 45 and 50 share '41-50'. Callers with a
truer mapping can pass their own spec to :func:`band_label`.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five-year groups used by the audience distributions: 1-10 is one group
# labelled '6-10', then five-year groups from 11-15 to 66-70.
AGE_GROUP_SPEC = [(1, 10, "6-10")] + [(lo, lo + 4, f"{lo}-{lo + 4}") for lo in range(11, 70, 5)]
AGE_GROUP_OTHER = "80-Beyond"

# Ten-year bands used by the leaderboards, 1-10 to 51-60.
AGE_BAND_SPEC = [(lo, lo + 9, f"{lo}-{lo + 9}") for lo in range(1, 60, 10)]
AGE_BAND_OTHER = "60-Beyond"

# The labels the age picker lists, in order ('1-5' is listed but no age maps to it).
AGE_GROUP_PICKER_LABELS = ["1-5"] + [f"{lo}-{lo + 4}" for lo in range(6, 60, 5)]

# Occupation codes and their names.
OCCUPATION_NAMES = {
    0: "other", 1: "academic/educator", 2: "artist", 3: "clerical/admin",
    4: "college/grad student", 5: "customer service", 6: "doctor/health care",
    7: "executive/managerial", 8: "farmer", 9: "homemaker", 10: "K-12 student",
    11: "lawyer", 12: "programmer", 13: "retired", 14: "sales/marketing",
    15: "scientist", 16: "self-employed", 17: "technician/engineer",
    18: "tradesman/craftsman", 19: "unemployed", 20: "writer",
}

# The 50 US states by postal code (no DC, territories or military codes).
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas",
    "CA": "California", "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho",
    "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas",
    "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi",
    "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada",
    "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah",
    "VT": "Vermont", "VA": "Virginia", "WA": "Washington", "WV": "West Virginia",
    "WI": "Wisconsin", "WY": "Wyoming",
}


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def band_label(age: str | Column, spec: list[tuple[int, int, str]], other: str) -> Column:
    """Label from the first (lo, hi, label) with lo <= age <= hi; ``other`` for
    any other value; null for a null age.

    Given a column name, the label is one SQL CASE expression, parsed once in
    the JVM; given a Column, it is built as a chain of ``when`` calls.
    """
    if isinstance(age, str):
        branches = " ".join(f"WHEN {_sql_name(age)} BETWEEN {lo} AND {hi} THEN {_sql_string(label)}"
                            for lo, hi, label in spec)
        return F.expr(f"CASE WHEN {_sql_name(age)} IS NULL THEN CAST(NULL AS STRING) {branches} "
                      f"ELSE {_sql_string(other)} END")
    expr = None
    for lo, hi, label in spec:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(other))


def age_group(age: str | Column) -> Column:
    return band_label(age, AGE_GROUP_SPEC, AGE_GROUP_OTHER)


def age_band(age: str | Column) -> Column:
    return band_label(age, AGE_BAND_SPEC, AGE_BAND_OTHER)


def _sql_literal(value) -> str:
    return _sql_string(value) if isinstance(value, str) else str(int(value))


def code_label(code: str | Column, mapping: dict) -> Column:
    """Dictionary lookup in a literal map; unknown or null codes give null.

    Given a column name, the map is one SQL expression parsed once in the JVM.
    """
    if isinstance(code, str):
        pairs = ", ".join(f"{_sql_literal(k)}, {_sql_string(v)}" for k, v in sorted(mapping.items()))
        return F.expr(f"try_element_at(map({pairs}), {_sql_name(code)})")
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])
    return F.try_element_at(literal, code)


def occupation_name(code: str | Column) -> Column:
    return code_label(code, OCCUPATION_NAMES)


def state_name(code: str | Column) -> Column:
    return code_label(code, STATE_NAMES)
