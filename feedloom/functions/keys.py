"""Surrogate key generation using BLAKE2b, which has no built-in Spark function.

Hashing runs on Arrow batches. Each UDF's closure relies only on the standard library, so it is
serialized with the job and executors do not need this package installed.
"""

from collections.abc import Callable
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from feedloom.functions.columns import ColumnOrName, as_column


def _digest_text(
    text: ColumnOrName, digest_size: int, formatter: Callable[[bytes], str]
) -> Column:
    @arrow_udf("string")
    def digest(values: pa.Array) -> pa.Array:
        hashes = [
            (
                None
                if value is None
                else formatter(blake2b(value, digest_size=digest_size).digest())
            )
            for value in values.to_pylist()
        ]
        return pa.array(hashes, pa.string())

    return digest(as_column(text).cast("binary"))


def hex_key(text: ColumnOrName) -> Column:
    """Return the 16-byte digest of the UTF-8 text as 32 lowercase hex digits."""
    return _digest_text(text, 16, bytes.hex)


def short_number(text: ColumnOrName, digits: int = 16) -> Column:
    """Return the 8-byte digest (unsigned, big-endian) modulo 10^digits as a decimal string."""
    modulus = 10**digits
    return _digest_text(
        text, 8, lambda digest: str(int.from_bytes(digest, "big") % modulus)
    )
