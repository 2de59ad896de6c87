"""Pseudonymise PII with keyed, format-preserving surrogates, using only built-in expressions.

Each distinct entity in the corpus gets a surrogate derived from an HMAC of its value. A surrogate
that collides with a real value or another entity's surrogate is regenerated, so the mapping is
one-to-one and consistent across documents and formatting variants. Texts without mentions pass
straight from the scan to the output; only the rest are materialized and joined.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once, constant_map, null_to_empty
from shelfwright.llm import entities
from shelfwright.llm.columns import (
    document_key,
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import with_computed
from shelfwright.storage import materialize, release

# Characters are replaced within the same alphabet to preserve script and pronounceability.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρσςτφχψ",
    "".join(dict.fromkeys("".join(entities.JAPANESE_SURNAMES))),
)
# Suffixes for synthetic given names, by script and gender.
_GENDER_ENDINGS = {
    r"\p{IsCyrillic}": {"female_name": "ика", "male_name": "мир"},
    r"\p{IsGreek}": {"female_name": "ίνα", "male_name": "ιος"},
    "": {"female_name": "ina", "male_name": "ert"},
}
_SYNTHETIC_NAME_KINDS = ("female_name", "male_name")
_NUMERIC_KINDS = ("card", "national_id", "phone")
# After this many consecutive collisions, treat the format as exhausted and append a digit.
_ATTEMPTS_PER_LENGTH = 8


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _build_given_name_surrogates(key: bytes) -> dict[str, str]:
    """Map each name to the next of the same script and gender in HMAC order (collision-free)."""
    surrogates = {}
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        surrogates.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return {old.lower(): new.lower() for old, new in surrogates.items()}


def _scramble_characters(value: Column, seed: Column) -> Column:
    """Lowercase the value and replace each letter and digit, keeping hex values hexadecimal."""

    def replace_char(is_hex: Column, char: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            F.when(is_hex & char.between("a", "f"), "abcdef"),
            F.get(
                F.filter(
                    F.lit(list(_ALPHABETS)), lambda charset: charset.contains(char)
                ),
                0,
            ),
            F.when(char.rlike(r"\p{L}"), _ALPHABETS[2]).otherwise(char),
        )
        return bind_once(
            alphabet,
            lambda charset: F.substr(
                charset,
                F.pmod(F.xxhash64(seed, index), F.length(charset)) + 1,
                F.lit(1),
            ),
        )

    chars = F.split(F.lower(value), "")
    return bind_once(
        value.rlike(r"\A(?=.{8}|.*::)[\p{XDigit}:]+\z"),
        lambda is_hex: F.array_join(
            F.transform(chars, lambda c, i: replace_char(is_hex, c, i)), ""
        ),
    )


def _with_luhn_check_digit(digits: Column) -> Column:
    """Replace the last digit of a card number with its Luhn check digit."""
    payload = F.left(digits, F.length(digits) - 1)
    weighted = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_ip_address(value: Column, seed: Column) -> Column:
    """Generate a valid IPv4 address with the same number of digits per octet as ``value``."""

    def replace_octet(octet: Column, index: Column) -> Column:
        min_value, range_size = (
            F.lit(by_length)[F.length(octet) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + F.pmod(F.xxhash64(seed, index), range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _apply_gender_ending(scrambled: Column, kind: Column) -> Column:
    """Replace the last letters of a scrambled given name with a gender-specific suffix."""
    endings = [
        (script, constant_map(by_gender)[kind])
        for script, by_gender in _GENDER_ENDINGS.items()
    ]
    ending = F.coalesce(
        *(F.when(scrambled.rlike(script), suffix) for script, suffix in endings)
    )
    return F.concat(
        F.left(scrambled, F.greatest(F.length(scrambled) - 3, F.lit(3))), ending
    )


def _generate_surrogates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Generate a candidate ``surrogate`` for each ``kind, entity``."""
    kind, entity, seed, scrambled = map(F.col, ("kind", "entity", "seed", "scrambled"))
    message = F.concat_ws(":", F.lit(str(attempt)), kind, entity)
    seeded = with_computed(pending, seed=hmac_sha256(key, message))
    # Keep the first digit: it identifies the card network or trunk prefix, not the person.
    number = F.concat(F.left(entity, F.lit(1)), F.substr(scrambled, F.lit(2)))
    surrogate = (
        F.when(kind == "card", _with_luhn_check_digit(number))
        .when(kind == "phone", number)
        .when(kind == "ip_address", _generate_ip_address(entity, seed))
        .when(kind.isin(*_SYNTHETIC_NAME_KINDS), _apply_gender_ending(scrambled, kind))
        .otherwise(scrambled)
    )
    extra_digits = (
        F.pmod(F.xxhash64(F.lit(i), seed), 10)
        for i in range(attempt // _ATTEMPTS_PER_LENGTH)
    )
    return with_computed(seeded, scrambled=_scramble_characters(entity, seed)).select(
        kind, entity, F.concat(surrogate, *extra_digits).alias("surrogate")
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind, entity`` a unique ``surrogate`` that matches no real value.

    When entities collide on a surrogate, the smallest entity keeps it and the rest are retried.
    """
    originals = pending = materialize(mentions.select("kind", "entity").distinct())
    reserved = originals.selectExpr("kind", "lower(entity) AS surrogate")
    assignments = []
    for attempt in count():
        candidates = _generate_surrogates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        assigned = materialize(
            candidates.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
        )
        assignments.append(assigned)
        if assigned.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize(pending.join(assigned, ["kind", "entity"], "left_anti"))


def _interleave(gaps: Column, parts: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, parts, lambda gap, part: F.concat_ws("", gap, part)), ""
    )


def _match_original_format(value: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the original's separators (numeric kinds) or casing (other kinds) to the surrogate."""
    chars = F.split(surrogate, "")
    cased_chars = F.zip_with(
        chars,
        F.split(value, ""),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    with_separators = _interleave(F.split(value, "[0-9]"), chars)
    formatted = F.when(kind.isin(*_NUMERIC_KINDS), with_separators).when(
        value == F.upper(value), F.upper(surrogate)
    )
    return formatted.otherwise(F.array_join(cased_chars, ""))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract candidate mentions with their index ``at`` in ``doc`` and normalised ``entity``.

    ``kind`` is null for words not recognised as names in their document, and for card-length digit
    sequences that have neither card-style grouping nor a valid check digit.
    """
    kind = F.col("kind")
    value = F.col("value")
    has_names = F.size("names") > 0
    name_words = docs.select("doc", F.inline("names"))
    name_roles = name_words.groupBy("doc", "word").agg(F.expr("min(role) AS role"))
    matches = entities.split_on_mentions(
        lambda pattern: F.regexp_extract_all("text", pattern, 0), has_names
    )
    mentions = docs.select("doc", F.posexplode(matches).alias("at", "mention"))
    words = mentions.withColumn("word", F.lower("mention"))
    with_roles = words.join(name_roles, ["doc", "word"], "left")
    parts = entities.parse_mention(F.col("mention"), F.col("role"))
    parsed = with_computed(with_roles, parts=parts).select(
        "doc", "at", "mention", "parts.*"
    )
    is_ungrouped_card = (kind == "card") & value.rlike(r"\A\d+\z")
    entity = (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind == "secret", value)
        .otherwise(F.lower(value))
    )
    validated_kind = F.when(
        is_ungrouped_card, F.when(value == _with_luhn_check_digit(value), kind)
    ).otherwise(kind)
    return parsed.withColumns({"entity": entity, "kind": validated_kind})


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card and id numbers, and secrets in ``text``.

    Surrogates preserve the original's length, script, casing and separators. Cards have a valid
    check digit and IP addresses valid octets. Given names keep their gender, inferred from a name
    list, title or suffix. A name extends from a title or known given name through all following
    capitalised words and particles. Once it is recognised in a document, its words are also
    replaced where they appear alone or in uppercase. Surrogates are longer only for short given
    names and formats that the corpus nearly exhausts. Version numbers, order numbers and ungrouped
    digits that fail the Luhn check are unchanged. Adds ``n_replaced`` and the sorted ``kinds``.

    Surrogates are deterministic for a given ``key`` and corpus. Anyone with the key can test
    guessed values, and it is visible in query plans, so keep it and Spark's event logs private.

    Each row is processed on its own text, regardless of its id. Texts without mentions, including
    null and empty ones, are returned unchanged.
    """
    if not key:
        raise ValueError("key must not be empty")
    key = key.encode() if isinstance(key, str) else key
    kind, value = F.col("kind"), F.col("value")
    df = rename_passthrough_columns(docs, "doc_id", "text")
    may_contain_entity = entities.may_contain_entity(null_to_empty("text"))
    derived_columns = {
        "doc": document_key(),
        "names": entities.extract_name_words(F.col("text")),
    }
    candidate_docs = materialize(
        df.filter(may_contain_entity).withColumns(derived_columns)
    )
    mentions = materialize(_extract_mentions(candidate_docs))
    surrogates = assign_surrogates(mentions.filter(kind != "given_name"), key)
    given_name_surrogate = constant_map(_build_given_name_surrogates(key))[
        F.col("entity")
    ]
    replacement = F.concat(
        "lead", _match_original_format(value, kind, F.col("surrogate")), "tail"
    )
    reported_kind = F.when(kind.isin(*_SYNTHETIC_NAME_KINDS), "given_name").otherwise(
        kind
    )
    changes = materialize(
        salted_join(mentions, surrogates, ["kind", "entity"], "left", spread_by="doc")
        .withColumn(
            "surrogate",
            F.when(kind == "given_name", given_name_surrogate).otherwise(
                F.col("surrogate")
            ),
        )
        .withColumn(
            "new", F.when(kind.isNull(), F.col("mention")).otherwise(replacement)
        )
        .withColumn("kind", reported_kind)
        .groupBy("doc")
        .agg(F.expr("sort_array(collect_set(struct(at, new, kind))) AS changes"))
    )
    release(mentions)

    all_docs = candidate_docs.join(changes, "doc", "left").unionByName(
        df.filter(~may_contain_entity), allowMissingColumns=True
    )
    gaps = entities.split_on_mentions(
        lambda pattern: F.split("text", pattern), F.size("names") > 0
    )
    rewritten = F.when(F.isnotnull("changes"), _interleave(gaps, F.col("changes.new")))
    kinds = F.coalesce(F.array_compact("changes.kind"), F.array())
    replaced = all_docs.withColumns(
        {
            "text": rewritten.otherwise(F.col("text")),
            "n_replaced": F.size(kinds).cast("bigint"),
            "kinds": F.sort_array(F.array_distinct(kinds)),
        }
    )
    return restore_passthrough_columns(replaced, docs, "n_replaced", "kinds")
