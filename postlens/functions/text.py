"""Tokens and hashed token codes of post text.

A text's tokens are the maximal runs of Unicode letters or digits in its
lower-cased form. A token's code is the first eight hex digits of the MD5 of
its UTF-8 bytes, read as an unsigned 32-bit number. In a vector of ``dim``
buckets the token adds +1 to bucket ``code % dim`` when ``code < 2**31`` and
-1 otherwise (signed feature hashing, Weinberger et al. 2009).

Everything here is a built-in expression, so it runs inside whole-stage code
generation with no Python on the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SIGN_SPLIT = 2**31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of tokens of a text; null text gives null, no tokens an empty array."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def token_code(token: Column) -> Column:
    """Unsigned 32-bit code of one token, from the first 8 hex digits of its MD5."""
    return F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long")


def token_codes(text: Column | str) -> Column:
    """Array of token codes of a text."""
    return F.transform(tokens(text), token_code)


def signed_buckets(text: Column | str, dim: int) -> Column:
    """Per token, ``+(bucket + 1)`` or ``-(bucket + 1)``: bucket and sign in one int.

    The 1-based magnitude indexes weight arrays directly with ``element_at``.
    """

    def encode(t: Column) -> Column:
        code = token_code(t)
        slot = (code % F.lit(dim) + F.lit(1)).cast("int")
        return F.when(code < F.lit(SIGN_SPLIT), slot).otherwise(-slot)

    return F.transform(tokens(text), encode)
