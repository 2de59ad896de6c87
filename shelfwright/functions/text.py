"""General-purpose column expressions for text."""

import unicodedata
from collections.abc import Callable, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property; Spark's default trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def constant_map(entries: Mapping[str, object]) -> Column:
    """Build a string map literal, sent to Spark as a single string rather than entry by entry."""
    serialized = "\n".join(f"{key}\t{value}" for key, value in entries.items())
    return F.str_to_map(F.lit(serialized), F.lit("\n"), F.lit("\t"))


def replace(text: Column, old: str, new: str = "") -> Column:
    """Replace every occurrence of the literal ``old``."""
    return F.replace(text, F.lit(old), F.lit(new))


def null_to_empty(text: Column | str) -> Column:
    """Convert null to an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_leading(text: Column) -> Column:
    """Remove leading Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s+", "")


def remove_whitespace(text: Column) -> Column:
    """Remove all Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\s+", "")


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII (single-byte) characters."""
    return F.octet_length(text) == F.length(text)


def extract_first_number(text: Column) -> Column:
    """Extract the first ASCII digit run as a string without leading zeros; '' if there is none."""
    return F.regexp_extract(text, "0*([0-9]+)", 1)


def parse_unsigned_int(text: Column, max_digits: int) -> Column:
    """Parse a string of one to ``max_digits`` ASCII digits; return null for any other input."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def ngrams(text: Column, size: Column | int) -> Column:
    """Return the distinct character n-grams of ``size`` code points."""
    pattern = F.concat(F.lit("(?s)(?=(.{"), F.lit(size), F.lit("}))."))
    return F.array_distinct(F.regexp_extract_all(text, pattern, 1))


@cache
def _build_nfkc_digit_map() -> dict[str, str]:
    """Map non-ASCII characters to their NFKC form if it has an ASCII digit (all below U+20000)."""
    digits = set("0123456789")
    nfkc_forms = (
        (char, unicodedata.normalize("NFKC", char))
        for char in map(chr, range(0x80, 0x20000))
    )
    return {char: form for char, form in nfkc_forms if not digits.isdisjoint(form)}


def normalize_digits(text: Column) -> Column:
    """Replace characters such as １, ⑫ and ㎡ with their NFKC forms.

    NFKC never composes a digit with an adjacent character, so the result has exactly the same
    digit runs as the fully normalised text, without the need for a Python UDF.
    """
    nfkc_forms = _build_nfkc_digit_map()
    lookup_map = constant_map(nfkc_forms)
    normalized_chars = F.transform(
        F.split(text, ""), lambda char: F.coalesce(lookup_map[char], char)
    )
    is_normalized = is_ascii(text) | (
        F.translate(text, "".join(nfkc_forms), "") == text
    )
    return F.when(is_normalized, text).otherwise(F.array_join(normalized_chars, ""))


def normalize_text(text: Column) -> Column:
    """NFKC-normalise and lowercase the text for width- and case-insensitive comparison."""

    @F.arrow_udf("string")
    def normalize_batch(texts: pa.Array) -> pa.Array:
        values = texts.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                value and unicodedata.normalize("NFKC", value).lower()
                for value in values
            ],
            texts.type,
        )

    return normalize_batch(text)
