"""Column expressions for tokenization and text statistics. Null text is treated as empty.

Functions that take an array reference it several times, so pass them a precomputed column.
"""

from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once, null_to_empty

# Most text is lowercase or caseless letters and whitespace, so these are stripped before counting
# the other classes. Any character that matches no class counts as a symbol.
_PLAIN_TEXT_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\s]+"
_CHARACTER_CLASS_PATTERNS = {
    "capital": r"\p{Lu}",
    "digit": r"\p{N}",
    "punctuation": "[.,;:'\"()、。-]",
}
CHARACTER_CLASSES = ("letter", "space", *_CHARACTER_CLASS_PATTERNS, "symbol")
# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, without normalisation."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return F.regexp_extract_all(
        F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def tokenize_multilingual(text: Column | str) -> Column:
    """Split text like :func:`tokenize`, but emit one token per character for unspaced scripts."""
    alphanumeric = r"\p{L}\p{M}\p{N}"
    token_pattern = (
        f"[a-z0-9[{alphanumeric}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[{alphanumeric}]"
    )
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(token_pattern), 0)


def shingles(tokens: Column, size: int) -> Column:
    """Return all n-grams of ``size`` tokens as strings, in order and including duplicates."""
    start_tokens = F.slice(tokens, 1, F.greatest(F.size(tokens) - size + 1, F.lit(0)))
    return F.transform(
        start_tokens,
        lambda first, i: F.concat_ws(
            " ", first, *(tokens[i + k] for k in range(1, size))
        ),
    )


def count_repeats(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def lines(text: Column | str) -> Column:
    """Return the non-blank lines of the text."""
    return F.filter(F.split(null_to_empty(text), "\n"), lambda line: line.rlike(r"\S"))


def count_characters(text: Column | str, character_class: str) -> Column:
    """Count the characters that match a regex character class."""
    return F.regexp_count(null_to_empty(text), F.lit(character_class))


def character_class_ratios(text: Column | str, non_space_count: Column) -> Column:
    """Return the ratio of each of ``CHARACTER_CLASSES``, given the text's non-whitespace length."""
    length = F.length(null_to_empty(text))

    def count_classes(remaining: Column) -> Column:
        class_counts = [
            count_characters(remaining, pattern)
            for pattern in _CHARACTER_CLASS_PATTERNS.values()
        ]
        symbol_count = F.length(
            F.regexp_replace(
                remaining, "|".join(_CHARACTER_CLASS_PATTERNS.values()), ""
            )
        )
        return F.array(
            non_space_count - F.length(remaining),
            length - non_space_count,
            *class_counts,
            symbol_count,
        )

    # Strip ASCII first, as it is several times faster to match than a Unicode category.
    stripped = F.regexp_replace(null_to_empty(text), f"[{ascii_lowercase} ]+", "")
    return bind_once(
        bind_once(F.regexp_replace(stripped, _PLAIN_TEXT_PATTERN, ""), count_classes),
        shares,
    )


def total(numbers: Column) -> Column:
    """Return the sum of a numeric array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def shares(counts: Column) -> Column:
    """Normalise the counts to sum to one, or return zeros if they are all zero."""
    return bind_once(
        total(counts),
        lambda count_sum: F.transform(
            counts, lambda n: F.coalesce(F.try_divide(n, count_sum), F.lit(0.0))
        ),
    )
