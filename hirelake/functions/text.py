"""Column expressions for text normalisation, hashing and markup cleanup.

All helpers return JVM-side Column expressions so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whitespace as Python's str.isspace() sees it: Java's Unicode \s plus the
# four information separators U+001C..U+001F.
WS = r"[\s\x1c-\x1f]"
# Regex flags: Unicode classes (\d, \s, \w) and case-insensitive matching.
UNI = "(?U)"
UNI_CI = "(?iU)"


def col_or_empty(c: str | Column) -> Column:
    """A string column with nulls read as ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def strip_ws(c: str | Column) -> Column:
    """Trim Unicode whitespace from both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(col_or_empty(c), f"{UNI}^{WS}+|{WS}+$", "")


def norm(c: str | Column) -> Column:
    """Lower-case, trim and collapse each whitespace run to one space; null is ''."""
    # Single spaces, which most runs are, stay as they are.
    collapsed = F.regexp_replace(F.lower(col_or_empty(c)), rf"{UNI}[\s\x1c-\x1f&&[^ ]]{WS}*| {WS}+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def fingerprint(title: str | Column, company: str | Column, link: str | Column) -> Column:
    """Identity key of a posting: hex SHA-256 of norm(title)|norm(company)|norm(link)."""
    return F.sha2(F.concat_ws("|", norm(title), norm(company), norm(link)), 256)


def company_key(company: str | Column) -> Column:
    """Employer key used by reports: the normalised company name."""
    return norm(company)


def remove_tags(c: str | Column, replacement: str = "") -> Column:
    """Remove markup tags: anything from '<' to the next '>'."""
    return F.regexp_replace(col_or_empty(c), r"<[^>]*>", replacement)


def contains_any(text: Column, terms: list[str]) -> Column:
    """True when any of the literal terms is a substring of text."""
    out = F.lit(False)
    for t in terms:
        out = out | text.contains(F.lit(t))
    return out


def keep_flagged(df: DataFrame, flag: Column, columns: list[str]) -> DataFrame:
    """Rows where flag is true, projected to columns, without re-evaluating flag's inputs.

    A plain filter over computed columns is pushed below their projection
    and the expressions are then evaluated twice. Routing the row through a
    one-element generator keeps the filter above the computed values.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in columns], flag.alias("__keep"))
    staged = df.select(F.inline(F.array(packed)))
    return staged.where(F.col("__keep")).select(*columns)
