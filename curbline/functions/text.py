"""Text normalization. Non-ASCII letters are left unchanged, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import length, translate, trim, when

LONG_SHAPE = "long"


def shape(text: Column | str, max_length: int = 16) -> Column:
    """Return a format mask: uppercase letters become ``A``, lowercase ``a`` and digits ``9``."""
    mask_chars = (
        "A" * len(ascii_uppercase) + "a" * len(ascii_lowercase) + "9" * len(digits)
    )
    masked = translate(text, ascii_uppercase + ascii_lowercase + digits, mask_chars)
    return when(length(text) > max_length, LONG_SHAPE).otherwise(masked)


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)
