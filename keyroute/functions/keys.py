"""Validation rules on record keys.

The routing rule looks at the record key only, never at the payload: a record
fails when its key bytes are exactly ``bad``. A null key is valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rejected key and the error text carried by every failure.
BAD_KEY = b"bad"
BAD_KEY_MESSAGE = "That key was BAD"

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_WHITE_SPACE = "^\\p{IsWhite_Space}+|\\p{IsWhite_Space}+$"


def is_bad_key(key_bytes: Column) -> Column:
    """True when the key bytes are exactly ``bad``; never null (a null key is not bad)."""
    return key_bytes.eqNullSafe(F.lit(bytearray(BAD_KEY)))


def is_near_bad_key(key_text: Column) -> Column:
    """True for a key that is not exactly ``bad`` but is after trimming and lower-casing.

    Trimming removes Unicode white space at both ends; look-alike letters from
    other scripts and combining marks are left alone, so they never match.
    """
    bad = F.lit(BAD_KEY.decode())
    folded = F.lower(F.regexp_replace(key_text, _EDGE_WHITE_SPACE, ""))
    # The cheap substring test runs first and skips the pattern for almost every key.
    return key_text.isNotNull() & F.lower(key_text).contains(bad) & (key_text != bad) & (folded == bad)
