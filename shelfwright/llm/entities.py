"""Recognising personal data and secrets in text, with built-in regular expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once

# Common given names by script and gender. A name is replaced by another of its own list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Isabel
        Jennifer Jessica Julia Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia Sarah
        Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Andreas Antonio Carlos Charles Daniel David François Hans James Javier
        John José Joseph Juan Klaus Manuel Matthew Michael Paul Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("japanese", "female"): "花子 恵子 幸子 美咲 由美 陽子".split(),
    ("japanese", "male"): "一郎 健太 翔太 大輔 太郎 直樹".split(),
}
# Common Japanese family names; without spaces or capitals, only a list can delimit them.
JAPANESE_SURNAMES = (
    "佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村 小林 加藤 吉田 山田 山口 松本 井上".split()
)


class EntityFormat(NamedTuple):
    """One way to write an entity. Only its ``value`` is private, not the ``lead`` and ``tail``."""

    kind: str
    value: str
    lead: str = ""
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_COUNTRY_CODE = r"\+(?:\d{1,3}[ .-]|\d)"
_SECRET_KEYWORD = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
_NOT_AFTER_VERSION_LABEL = (
    r"(?<!(?i:version|ver\.|release|build|firmware|section|chapter):? )"
)
_NOT_AFTER_ORDER_LABEL = (
    r"(?<!(?i:order|invoice|tracking|serial|reference)(?i: number| no\.?| id)?:? #?)"
)
_CARD_GROUPS = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_HEXTETS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
# Where two formats match at the same place, the earlier one counts.
ENTITY_FORMATS = (
    # The lengths are the longest that addresses and domain labels may have.
    EntityFormat(
        "email",
        r"[\p{LC}\d][\p{LC}\w.%+-]{0,63}+@[\p{LC}\d-]{1,63}(?:\.[\p{LC}\d-]{1,63}){0,8}",
        tail=r"\.\p{LC}{2,24}",
    ),
    EntityFormat(
        "secret",
        r"[!#-&(-~]{5,}[\w=]",
        lead=rf"""{_SECRET_KEYWORD}(?:= ?["']?|: ?["'])""",
    ),
    # After a bare colon, a short word without a digit is more likely prose.
    EntityFormat(
        "secret",
        r"(?=\S{0,11}\d|\S{12})[!#-&(-~]{5,}[\w=]",
        lead=f"{_SECRET_KEYWORD}: ?",
    ),
    EntityFormat(
        "secret",
        r"[\w.~+/-]{15,}\w=*",
        lead=r"AKIA|gh[pousr]_|sk-|xox[abp]-|(?i:bearer) ",
    ),
    EntityFormat(
        "card", rf"(?=\d{{4}}){_NOT_AFTER_ORDER_LABEL}(?:\d{{15,16}}|{_CARD_GROUPS})"
    ),
    EntityFormat("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityFormat(
        "ip_address",
        rf"(?=\d)(?<!\d\.){_NOT_AFTER_VERSION_LABEL}(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    ),
    EntityFormat(
        "ipv6_address",
        r"(?=\p{XDigit}{3,4}:)(?=[a-fA-F:]*\d)"
        rf"(?:{_HEXTETS}{{7}}|{_HEXTETS}{{0,5}}::{_HEXTETS}{{0,5}})",
    ),
    EntityFormat(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        lead=f"(?:{_COUNTRY_CODE})?",
    ),
    EntityFormat(
        "phone",
        r"(?=(?:[ .()-]{0,2}\d){8})\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}",
        lead=_COUNTRY_CODE,
    ),
    EntityFormat("phone", r"(?=[\d-]{12})0\d{1,4}-\d{1,4}-\d{4}"),
)

_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_JAPANESE_SURNAME = "|".join(JAPANESE_SURNAMES)
_CAPITALIZED_WORD = r"\p{Lu}(?:\p{Ll}*+['’-]?\p{Lu})*+\p{Ll}++"
_TITLES = {
    "female": "Mrs|Ms|Miss|Mme|Sra|Frau",
    "male": "Mr|Sr|Herr",
    None: "Dr|Prof",
}
_TITLE = rf"(?:{'|'.join(_TITLES.values())})\.? "
# Small words inside names. They identify nobody and stay as they are.
_PARTICLE = "(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|ibn|al|el|ter|zu) "
# Capitalised words that end a name, as in a headline.
_NAME_STOPWORD = rf"(?:The|An|And|Or|But|In|On|At|Of|For|To|By|With|From|Is|Was|Has|He|She|It)\b|{_TITLE}"
_NAME_WORD = rf"(?:\p{{Lu}}\. |{_PARTICLE})*+(?!{_NAME_STOPWORD}){_CAPITALIZED_WORD}"
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?:(?:{_TITLE})++|(?:{_GIVEN_NAME}) ){_NAME_WORD}(?: {_NAME_WORD})*+"
    rf"|(?=\p{{Lo}})(?:{_JAPANESE_SURNAME})(?:[ 　]?(?:{_GIVEN_NAME})|(?=様|さん|氏))"
)
_UPPERCASE_WORD = r"\p{Lu}(?:['’-]?\p{Lu})++"
_ANY_NAME_WORD = rf"{_CAPITALIZED_WORD}|{_UPPERCASE_WORD}|(?=\p{{Lo}})(?:{_JAPANESE_SURNAME}|{_GIVEN_NAME})"
# The endings that tell the gender of Russian and Greek family names and patronymics are kept.
_RUSSIAN_ENDING = "[ое]вна|[ое]вич|ова?|ева?|ина?|ский|ская"
_SURNAME_ENDING = f"{_RUSSIAN_ENDING}|ος|ου|ης|η|ας|α"
# Failing a title or a listed name, these endings make a name female.
_FEMALE_ENDING = r"(?:[aаяαη]|ine|ette|elle|ie)\z"
_IDENTIFIER = "|".join(f"(?:{f.lead})(?:{f.value})(?:{f.tail})" for f in ENTITY_FORMATS)


def _with_word_boundaries(*patterns: str) -> str:
    return rf"(?<![\p{{LC}}\d])(?:{'|'.join(patterns)})(?![\p{{LC}}\d])"


def may_contain_entity(text: Column) -> Column:
    """Whether the text may mention an entity."""
    return text.rlike(_with_word_boundaries(_IDENTIFIER, _FULL_NAME))


def _infer_gender(name: Column, first_word: Column) -> Column:
    """A full name's gender by its title, else by a listed given name, else by its first word."""
    signs = [(own, rf"(?:{titles})\.? ") for own, titles in _TITLES.items() if own]
    signs += [
        (own, _with_word_boundaries(*names)) for (_, own), names in GIVEN_NAMES.items()
    ]
    signs += [("female", r"[ое]вна(?!\p{L})"), ("male", r"[ое]вич(?!\p{L})")]
    by_ending = F.when(first_word.rlike(_FEMALE_ENDING), "female").otherwise("male")
    return F.coalesce(
        *(F.when(name.rlike(sign), own) for own, sign in signs), by_ending
    )


def extract_name_words(text: Column) -> Column:
    """The words of the names that a title, an honorific or a known given name marks as such.

    Each is a lower-case ``word`` with its ``role``: 'given_name' if it is listed, 'female_name' or
    'male_name' for other given names, and 'surname'.
    """

    def with_roles(name: Column, words: Column) -> Column:
        def described(word: Column, at: Column, gender: Column) -> Column:
            is_last = (at == F.size(words) - 1) | word.rlike(
                rf"(?:{_RUSSIAN_ENDING}|\p{{Lo}})\z"
            )
            role = F.when(word.rlike(rf"\A(?:{_GIVEN_NAME})\z"), "given_name").when(
                is_last, "surname"
            )
            given = F.concat(gender, F.lit("_name"))
            return F.struct(
                F.lower(word).alias("word"), role.otherwise(given).alias("role")
            )

        gender = _infer_gender(name, F.get(words, 0))
        return bind_once(
            gender, lambda own: F.transform(words, lambda w, at: described(w, at, own))
        )

    def words_of(name: Column) -> Column:
        untitled = F.regexp_replace(name, rf"\A(?:{_TITLE})++", "")
        words = F.regexp_extract_all(untitled, F.lit(_ANY_NAME_WORD), 0)
        return bind_once(words, lambda own: with_roles(name, own))

    names = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_with_word_boundaries(_FULL_NAME)), 0)
    )
    return F.flatten(F.transform(names, words_of))


def split_on_mentions(cut: Callable[[Column], Column], has_names: Column) -> Column:
    """``cut(pattern)`` for all identifiers and, in a text with names, all words that may be one.

    The pattern is a constant, so its cost does not grow with the number of names in a text.
    """
    with_words = F.lit(_with_word_boundaries(_IDENTIFIER, _ANY_NAME_WORD))
    return F.when(has_names, cut(with_words)).otherwise(
        cut(F.lit(_with_word_boundaries(_IDENTIFIER)))
    )


def parse_mention(mention: Column, role: Column) -> Column:
    """The ``kind``, ``lead``, ``value`` and ``tail`` of an identifier or a word with a ``role``."""

    def parsed(kind: Column, applies: Column, own: EntityFormat) -> Column:
        pattern = rf"\A({own.lead})({own.value})({own.tail})\z"
        parts = (
            F.regexp_extract(mention, pattern, group).alias(name)
            for group, name in enumerate(("lead", "value", "tail"), 1)
        )
        return F.when(
            applies & mention.rlike(pattern), F.struct(kind.alias("kind"), *parts)
        )

    inflected = EntityFormat("surname", ".{2,}?", tail=f"(?iu:{_SURNAME_ENDING})")
    return F.coalesce(
        parsed(role, role == "surname", inflected),
        parsed(role, role.isNotNull(), EntityFormat("name", ".+")),
        *(parsed(F.lit(own.kind), F.lit(True), own) for own in ENTITY_FORMATS),
    )
