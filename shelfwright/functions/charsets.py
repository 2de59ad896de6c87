"""Column expressions for Shift-JIS and CP932 that drop unencodable characters and invalid bytes.

Spark either fails on such input or substitutes a replacement character. These expressions remove
it before it reaches the built-in ``encode`` and ``decode``, so processing stays in the JVM.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.text import is_ascii

# Charset names recognised by both Python and the JVM.
SHIFT_JIS = "shift_jis"
CP932 = "ms932"

# Single-byte characters: ASCII and half-width katakana.
_SINGLE_BYTES = (*range(0x00, 0x80), *range(0xA1, 0xE0))
_LEAD_BYTES = (*range(0x81, 0xA0), *range(0xE0, 0xFD))
_TRAIL_BYTES = range(0x40, 0xFD)
_RAW_BYTES_CHARSET = "ISO-8859-1"


def allow_japanese_charsets(spark: SparkSession) -> None:
    """Enable all JVM charsets for the session; Spark 4 allows only a few by default."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@cache
def _build_double_byte_table(charset: str) -> dict[tuple[int, int], str]:
    chars_by_bytes = {}
    for lead in _LEAD_BYTES:
        for trail in _TRAIL_BYTES:
            decoded = bytes((lead, trail)).decode(charset, "replace")
            if "\ufffd" not in decoded:
                chars_by_bytes[lead, trail] = decoded
    return chars_by_bytes


@cache
def repertoire(charset: str) -> str:
    """Return all characters that round-trip through the charset."""
    return bytes(_SINGLE_BYTES).decode(charset) + "".join(
        _build_double_byte_table(charset).values()
    )


def find_unencodable_chars(text: Column, charset: str) -> Column:
    """Return the characters in the text that the charset cannot encode, including duplicates."""
    return F.when(is_ascii(text), "").otherwise(
        F.translate(text, repertoire(charset), "")
    )


def remove_unencodable_chars(text: Column, charset: str) -> Column:
    """Remove the characters that the charset cannot encode."""
    unencodable = find_unencodable_chars(text, charset)
    return F.when(unencodable == "", text).otherwise(
        F.call_function("translate", text, unencodable, F.lit(""))
    )


def _byte_class_pattern(byte_values: Iterable[int]) -> str:
    runs = groupby(enumerate(byte_values), key=lambda item: item[1] - item[0])
    spans = ([value for _, value in run] for _, run in runs)
    return "[" + "".join(rf"\x{span[0]:02x}-\x{span[-1]:02x}" for span in spans) + "]"


@cache
def _valid_char_pattern(charset: str) -> str:
    """Build a byte-level regex matching one double-byte character or a run of single-byte ones."""
    leads_by_trails = defaultdict(list)
    for lead, pairs in groupby(
        _build_double_byte_table(charset), key=lambda pair: pair[0]
    ):
        leads_by_trails[tuple(trail for _, trail in pairs)].append(lead)
    sorted_groups = sorted(leads_by_trails.items(), key=lambda item: -len(item[1]))
    double_byte_patterns = [
        _byte_class_pattern(leads) + _byte_class_pattern(trails)
        for trails, leads in sorted_groups
    ]
    return "|".join([_byte_class_pattern(_SINGLE_BYTES) + "+", *double_byte_patterns])


def decode_ignoring_errors(data: Column, charset: str) -> Column:
    """Decode bytes, skipping any byte that does not start a valid character."""
    invalid_byte_pattern = rf"(?s)\G((?:{_valid_char_pattern(charset)})*+)."
    valid_bytes = F.regexp_replace(
        F.decode(data, _RAW_BYTES_CHARSET), invalid_byte_pattern, "$1"
    )
    return F.decode(F.encode(valid_bytes, _RAW_BYTES_CHARSET), charset)
