"""Category normalization, numeric parsing, email domain checks and pseudonymization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.functions.values import ColumnOrName, as_column, finite_or_null

# Public email providers, as opposed to corporate domains.
FREE_MAIL_DOMAINS = ("freemail.example", "postbox.example")

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and replace each space with an underscore, without trimming."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("_"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept `12d` or `NaN`."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-space character."""
    return F.trim(text) != ""


def is_free_mail(
    email: ColumnOrName, domains: Sequence[str] = FREE_MAIL_DOMAINS
) -> Column:
    """Check whether the trimmed, lowercased email address belongs to one of `domains`."""
    address = F.lower(F.trim(email))
    return address.contains("@") & F.substring_index(address, "@", -1).isin(*domains)


def pseudonym(identifier: ColumnOrName) -> Column:
    """Return the hex MD5 of an id or address. Usable as a join key, but not true anonymization."""
    return F.md5(as_column(identifier).cast("string"))
