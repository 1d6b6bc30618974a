"""Text normalisation of company names, registration numbers and login ids.

Only Unicode NFKC has no JVM built-in; it runs as an Arrow-batched pandas UDF.
Everything else stays in Catalyst expressions.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tallyline.config import DEFAULT_RULES, Rules

# Java regex for whitespace: ASCII whitespace plus every Unicode space separator.
WHITESPACE = r"[\s\p{Z}\x{FEFF}]"


def _nfkc_value(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value)


@pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """NFKC-normalise a string column (full-width forms, ㈜ and compatibility spaces)."""
    return values.map(_nfkc_value, na_action="ignore")


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, WHITESPACE, "")


def regex_trim(col: Column) -> Column:
    """Trim Unicode whitespace from both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def _alternation(tokens) -> str:
    return "|".join(re.escape(t) for t in sorted(tokens, key=len, reverse=True))


def remove_tokens(col: Column, tokens) -> Column:
    """Delete every occurrence of the literal tokens."""
    if not tokens:
        return col
    return F.regexp_replace(col, _alternation(tokens), "")


def normalize_name(name: Column, rules: Rules = DEFAULT_RULES, normalized: Column | None = None) -> Column:
    """NFKC, trim, lower-case, drop legal forms anywhere, then drop all whitespace.

    Branch suffixes and their brackets are kept. NULL stays NULL. ``normalized`` lets a
    caller pass an already NFKC-normalised column so the Python step runs once per row.
    """
    n = nfkc(name) if normalized is None else normalized
    return strip_whitespace(remove_tokens(F.lower(regex_trim(n)), rules.legal_forms))


def is_generic_name(name: Column, rules: Rules = DEFAULT_RULES, normalized: Column | None = None) -> Column:
    """True when the whole name, after a light normalisation, is a placeholder; NULL gives false."""
    n = nfkc(name) if normalized is None else normalized
    probe = strip_whitespace(remove_tokens(F.lower(regex_trim(F.coalesce(n, F.lit("")))), rules.generic_strip_forms))
    return probe.isin(list(rules.generic_names))


def digits_only(col: Column) -> Column:
    """Keep the digits of a registration number; empty gives NULL."""
    return F.nullif(F.regexp_replace(col, r"[^0-9]", ""), F.lit(""))


def test_probe(name: Column, code: Column, normalized: Column | None = None) -> Column:
    """Text searched for test keywords: normalised name without whitespace, a space, the code."""
    n = nfkc(name) if normalized is None else normalized
    return F.concat(
        strip_whitespace(F.lower(F.coalesce(n, F.lit("")))),
        F.lit(" "),
        F.lower(F.coalesce(code, F.lit(""))),
    )


def contains_any(col: Column, keywords) -> Column:
    """True when ``col`` contains any keyword (compared lower-cased); never NULL."""
    if not keywords:
        return F.lit(False)
    pattern = _alternation([k.lower() for k in keywords])
    return F.coalesce(col.rlike(pattern), F.lit(False))
