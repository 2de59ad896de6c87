"""License detection as an exact set-containment join of text blocks with templates.

Template words are sorted by corpus frequency. A block that contains enough of a template must
contain one of its few rarest words, so blocks are only extracted around those (prefix filter). A
block is pruned if it has too few template words overall (length filter), or too few from that word
onward in the sort order (positional filter). The exact overlap is computed for the remaining blocks
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). The search uses
only built-in expressions and a broadcast of the templates, so it shuffles no text.
"""

import re
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions.text import null_to_empty
from shelfwright.llm.columns import (
    document_key,
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from shelfwright.scaling.rows import with_computed

# Limits the size of the broadcast index and of the word counts collected to the driver.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
_MIN_STRIDE = 8
_PREFIX_SCHEMA = """word string, template int, label string, stride int, needed int, from_here int,
               wording array<string>, unless array<string>"""


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_WORD_PATTERN), 0)


def _sort_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    corpus_words = docs.select(F.explode(_tokenize("text")).alias("word"))
    counts = dict(
        corpus_words.filter(F.col("word").isin(vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _match_templates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    template_words = [
        re.findall(_WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sorted_vocab = _sort_by_frequency(
        docs, {word for words in template_words for word in words}
    )
    rank = {word: i for i, word in enumerate(sorted_vocab)}

    prefixes = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        distinct_words = sorted(set(words), key=rank.get)
        min_overlap = ceil(round(threshold * len(distinct_words), 9))
        stride = max(len(words), _MIN_STRIDE)
        exclusions = re.findall(_WORD_PATTERN, template.unless.lower())
        prefixes += [
            (
                word,
                template_id,
                template.label,
                stride,
                min_overlap,
                len(distinct_words) - i,
                words,
                exclusions,
            )
            for i, word in enumerate(
                distinct_words[: len(distinct_words) - min_overlap + 1]
            )
        ]
    table = pa.table(
        list(zip(*prefixes)), names=StructType.fromDDL(_PREFIX_SCHEMA).names
    )
    index = F.broadcast(docs.sparkSession.createDataFrame(table, _PREFIX_SCHEMA))

    tokenized = with_computed(
        docs.select("doc_id", "text"), doc=document_key(), words=_tokenize("text")
    )
    hits = tokenized.selectExpr("doc", "words", "posexplode(words) AS (at, word)").join(
        index, "word"
    )
    block_starts = hits.selectExpr(
        "*", "explode(array(at - at % stride - stride, at - at % stride)) start"
    )
    blocks = with_computed(
        block_starts.filter("start >= 0"),
        block=F.expr("slice(words, start + 1, 2 * stride)"),
    )
    sorted_block_words = F.array_intersect(
        F.split(F.lit(" ".join(sorted_vocab)), " "), "block"
    )
    candidates = (
        with_computed(blocks, ordered=sorted_block_words)
        .filter("size(ordered) >= needed")
        .filter(
            "least(from_here, size(ordered) - array_position(ordered, word) + 1) >= needed"
        )
    )
    with_overlap = with_computed(
        candidates, overlap=F.expr("size(array_intersect(wording, ordered))")
    )
    positions_sql = """filter(sequence(start, start + stride - 1),
                       at -> slice(block, at - start + 1, size(wording)) = wording)"""
    return (
        with_overlap.filter("overlap >= needed AND NOT arrays_overlap(block, unless)")
        .selectExpr(
            "doc",
            "template",
            "label",
            "start",
            "start + size(block) AS end",
            "overlap / size(array_distinct(wording)) AS containment",
            f"{positions_sql} AS places",
        )
        .distinct()
    )


def find_license_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASES + NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return every block that contains at least ``threshold`` of a template's distinct words.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Blocks are sliding
    windows of 2n words with stride n, where n is the template length (minimum 8), so any exact
    occurrence fits entirely in one block. The columns are ``doc_id``, the ``template`` index and
    its ``label``, the block's word range ``start`` to ``end``, its ``containment``, and ``places``,
    the positions in its first half where an exact match starts. Duplicate rows count once.
    """
    return (
        _match_templates(docs, templates, threshold)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[LicenseTemplate] = PHRASES,
    notices: Sequence[LicenseTemplate] = NOTICES,
    threshold: float = 0.9,
) -> DataFrame:
    """Annotate each document with its :func:`find_license_blocks` matches for phrases and notices.

    ``labels`` holds the sorted labels of all matching blocks, and ``score`` their highest
    containment. ``phrase_places`` holds the ``start`` word position and ``label`` of every exact
    occurrence of one of the ``phrases``, in order. ``n_words`` is the text's word count.

    Each row is matched on its own text, regardless of its id. If nothing matches, as for a null or
    empty text, both lists are empty and the score is 0.
    """
    positions_sql = f"""if(template < {len(phrases)},
                    transform(places, at -> struct(bigint(at) AS start, label)), NULL)"""
    matches = (
        _match_templates(docs, [*phrases, *notices], threshold)
        .groupBy("doc")
        .agg(
            F.expr(
                f"array_sort(flatten(collect_list({positions_sql}))) AS phrase_places"
            ),
            F.expr("array_sort(collect_set(label)) AS labels"),
            F.expr("max(containment) AS score"),
        )
    )
    rows = rename_passthrough_columns(docs, "doc_id", "text").withColumns(
        {"doc": document_key(), "n_words": F.size(_tokenize("text")).cast("bigint")}
    )
    defaults = {"phrase_places": F.array(), "labels": F.array(), "score": F.lit(0.0)}
    scanned = rows.join(matches, "doc", "left").withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return restore_passthrough_columns(scanned, docs, "n_words", *defaults)
