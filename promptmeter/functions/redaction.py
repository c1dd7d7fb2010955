"""Redaction of personal data in free text.

Emails are replaced first, then runs of five or more digits, so the digits of
an address such as ``user123456@example.com`` vanish with the address.
Both patterns are Java regular expressions evaluated by ``regexp_replace``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An email: one or more ASCII letters, digits or ._%+-, then @, then one or
# more ASCII letters, digits, dots or hyphens, then a dot and two or more ASCII
# letters. Character classes are spelt out, so non-ASCII letters never match.
# A match can only begin where a run of such characters begins, or where the
# last match ended; a long unbroken token is then read once, not once for every
# character in it.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Five or more Unicode decimal digits (any script), even inside a word.
LONG_NUMBER_PATTERN = r"\p{Nd}{5,}"

EMAIL_MARKER = "[REDACTED_EMAIL]"
NUMBER_MARKER = "[REDACTED_NUMBER]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact_emails(text) -> Column:
    """Replace every email address with ``[REDACTED_EMAIL]``; null stays null."""
    return F.regexp_replace(_col(text), EMAIL_PATTERN, EMAIL_MARKER)


def redact_numbers(text) -> Column:
    """Replace every run of five or more digits with ``[REDACTED_NUMBER]``."""
    return F.regexp_replace(_col(text), LONG_NUMBER_PATTERN, NUMBER_MARKER)


def redact_text(text) -> Column:
    """The ingest redaction: emails first, then long digit runs."""
    return redact_numbers(redact_emails(text))


def has_email(text) -> Column:
    """True when the text still holds an email address."""
    return _col(text).rlike(EMAIL_PATTERN)


def has_long_number(text) -> Column:
    """True when the text still holds a run of five or more digits."""
    return _col(text).rlike(LONG_NUMBER_PATTERN)
