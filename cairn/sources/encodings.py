"""Decoding legacy Korean text (EUC-KR) to Unicode strings.

EUC-KR here is the KS X 1001 code set, not its Windows extension.  A byte that
does not begin a valid character is dropped on its own and decoding resumes at
the next byte, so a cut character followed by a comma keeps the comma.  The JVM
decoder either fails or replaces such bytes (sometimes two at a time), so the
decoding runs as an Arrow-batched pandas UDF over the binary column.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# The Hangul filler.  Python's codec reads it as the start of an 8-byte
# composed syllable; in the code set it is a character of its own.
_FILLER_BYTES, _FILLER = b"\xa4\xd4", "\u3164"


def _decode_pairwise(raw: bytes) -> str:
    """Decode one code at a time: ASCII bytes alone, other codes as byte
    pairs; a byte that begins no valid code is dropped and decoding resumes at
    the next byte."""
    out, i, n = [], 0, len(raw)
    while i < n:
        if raw[i] < 0x80:
            out.append(chr(raw[i]))
            i += 1
            continue
        pair = raw[i:i + 2]
        if pair == _FILLER_BYTES:
            out.append(_FILLER)
            i += 2
            continue
        try:
            out.append(pair.decode("euc_kr"))
            i += 2
        except UnicodeDecodeError:
            i += 1
    return "".join(out)


def _decode_line(raw: bytes) -> str:
    if _FILLER_BYTES in raw:
        return _decode_pairwise(raw)
    # Without the filler the codec already drops a bad byte on its own.
    return raw.decode("euc_kr", "ignore")


def _decode_euc_kr(values: pd.Series) -> pd.Series:
    return values.map(lambda b: None if b is None else _decode_line(bytes(b)))


_decode_udf = F.pandas_udf(_decode_euc_kr, StringType())


def decode_euc_kr(raw: Column) -> Column:
    """Binary EUC-KR to string, dropping bytes that do not begin a character."""
    return _decode_udf(raw)
