"""Email address format validation for user registration."""

from pyspark.sql import Column
from pyspark.sql.functions import length

# A valid address fits this length limit and starts with this pattern. Trailing text is allowed.
MAX_EMAIL_LENGTH = 256
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b"

# Java versions differ in how \b treats non-ASCII characters, so define the boundary explicitly.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_BOUNDARY = (
    rf"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
)


def is_email(text: Column) -> Column:
    """Check whether the text passes email format validation."""
    pattern = r"\A" + EMAIL_PATTERN.replace(r"\b", _WORD_BOUNDARY)
    return (length(text) <= MAX_EMAIL_LENGTH) & text.rlike(pattern)
