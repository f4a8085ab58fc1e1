"""Text helpers for names and statement shapes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CTRL = r"[\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (what Java's ``trim`` does)."""
    return F.regexp_replace(_col(c), rf"\A{_CTRL}+|{_CTRL}+\z", "")


def normalize_name(c) -> Column:
    """Compare-form of a column name: stripped, then lower-cased (locale-free)."""
    return F.lower(strip_controls(c))


def statement_template(cmd) -> Column:
    """Shape of a statement, to group statements that differ only in literals.

    One leading ``/* ... */`` comment (up to its first ``*/``) and the white
    space after it are removed; each digit run not touching a letter, digit or
    underscore becomes ``?``; each run of U+0000..U+0020 becomes one space; the
    ends are trimmed. Case is kept.
    """
    cmd = _col(cmd)
    no_comment = F.regexp_replace(cmd, r"\A/\*(?s:.*?)\*/[\x00-\x20]*", "")
    masked = F.regexp_replace(
        no_comment, r"(?<![\p{L}\p{N}_])\p{Nd}+(?![\p{L}\p{N}_])", "?"
    )
    spaced = F.regexp_replace(masked, rf"{_CTRL}+", " ")
    return F.regexp_replace(spaced, r"\A +| +\z", "")
