"""Finding benchmark items inside documents, with built-in expressions only.

At every word of a document, windows of the items' sizes get a SimHash fingerprint. A multi-index of
Hamming blocks returns all item fingerprints within the radius, and the stretches around such a hit
are compared with the item exactly, by weighted shingles.

No radius holds every edited copy, and very short items have no useful fingerprint. So the same
index also lists each item's heaviest shingles, so many that the others together stay below the
threshold. Every leak holds one of those, which catches the rest.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.columns import (
    document_key,
    restore_passthrough_columns,
    rename_passthrough_columns,
)
from shelfwright.llm.simhash import HammingIndex, with_simhash
from shelfwright.llm.text import tokenize_multilingual
from shelfwright.scaling.keyed import salted_join
from shelfwright.scaling.rows import with_computed
from shelfwright.scaling.sizes import BROADCAST_ROWS, broadcast_if_small
from shelfwright.storage import materialize, release

# A stretch has so many words and an eighth of the item to spare on each side, for inserted words.
_MARGIN = 8
# Similarities are rounded to so many decimals.
_DECIMALS = 9
_CANDIDATE_COLUMNS = ("doc", "item", "first", "last", "by_simhash")
# Window sizes in pairs of neighbouring words. An item takes the largest that it fills.
_WINDOW_SIZES = (7, 15, 31)


@dataclass(frozen=True)
class ContaminationConfig:
    """When a document counts as holding an item.

    A word is a lower-case run of letters and digits, or one character of a script without spaces.
    An item's shingles of ``shingle_words`` words weigh less the more items have them, which
    discounts shared instructions; a shorter item is one shingle. The similarity is the share of
    that weight which one stretch of the document holds, and ``threshold`` of it makes a leak. A
    stretch may begin at any word, and is longer than the item by about a quarter and 16 words.

    Every leak is found, whatever the ``hamming`` radius. The index is broadcast in shards of about
    ``shard_rows``, one pass over the documents each.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    shard_rows: int = BROADCAST_ROWS
    hamming: HammingIndex = HammingIndex()

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 2 or self.shard_rows < 1:
            raise ValueError(f"settings out of range: {self}")


def _build_shingles(words: Column, width: Column) -> Column:
    starts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, at: F.array_join(F.slice(words, at + 1, width), " ")
    )


def _shingle_key(word_hash: str, width: str, search: ContaminationConfig) -> Column:
    """A shingle's key, from SQL for the hash of its word ``{k}``. No block's key is negative."""
    places = range(search.shingle_words)
    hashes = (f"if({k} < {width}, {word_hash.format(k=k)}, NULL)" for k in places)
    return F.expr(f"xxhash64({', '.join(hashes)}) | shiftleft(1L, 63)")


def _with_features(texts: DataFrame) -> DataFrame:
    """Replace ``words`` by their ``hashes`` and by ``features``, one per word and the next."""
    hashed = with_computed(
        texts, hashes=F.expr("transform(words, word -> xxhash64(word))")
    )
    pairs = F.expr("transform(hashes, (own, at) -> xxhash64(own, get(hashes, at + 1)))")
    return with_computed(hashed.drop("words"), features=pairs)


def _build_item_index(
    items: DataFrame, weights: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """The items by ``key``, each with its ``probe``: a window's size, or minus a shingle's width.

    An item is listed with the ``stored`` fingerprints of windows that cover it and overlap by half.
    """
    largest = (
        f"array_max(filter(array{_WINDOW_SIZES}, size -> size < size(words))) AS probe"
    )
    sized = _with_features(items.selectExpr("*", largest).filter("probe IS NOT NULL"))
    starts = "array_distinct(sequence(0, room, (probe + 1) DIV 2) || array(room))"
    windows = sized.selectExpr("*", "size(hashes) - 1 - probe AS room").selectExpr(
        "item",
        "width",
        "span",
        "probe",
        "features",
        f"explode(cast({starts} AS array<int>)) AS at",
    )
    keys = search.hamming.stored_keys(F.col("stored"), F.col("probe"))
    blocks = with_simhash(windows, "features", "stored", "at", "probe").select(
        F.explode_outer(keys).alias("key"), "item", "width", "span", "probe", "stored"
    )
    with_lighter = F.expr(
        "sum(weight) OVER (PARTITION BY item ORDER BY weight, shingle)"
    )
    heaviest = (
        weights.withColumns(
            {"with_lighter": with_lighter, "words": F.split("shingle", " ")}
        )
        .filter(F.col("with_lighter") >= search.threshold - 10**-_DECIMALS)
        .withColumn("key", _shingle_key("xxhash64(words[{k}])", "width", search))
        .selectExpr("key", "item", "width", "span", "-width", "NULL")
    )
    return materialize(blocks.union(heaviest))


def _find_candidates(
    docs: DataFrame, index: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """The stored places: ranges of shingles of an item's ``width`` that may hold a leak."""
    shards = max(1, ceil(index.count() / search.shard_rows))
    probes = F.lit([row.probe for row in index.select("probe").distinct().collect()])
    texts = with_computed(
        docs.select("doc_id", "text"), words=tokenize_multilingual("text")
    )
    windows = (
        _with_features(with_computed(texts, doc=document_key()).select("doc", "words"))
        .selectExpr("*", "posexplode(hashes) AS (at, word)")
        .withColumn("probe", F.explode(probes.cast("array<int>")))
        .filter("at + if(probe > 0, probe + 1, -probe) <= size(hashes)")
    )
    keys = F.when(
        F.col("probe") > 0, search.hamming.lookup_keys(F.col("print"), F.col("probe"))
    ).otherwise(F.array(_shingle_key("hashes[at + {k}]", "-probe", search)))
    lookups = with_simhash(windows, "features", "print", "at", "probe").select(
        "doc", "at", "print", F.explode(keys).alias("key")
    )

    def search_shard(shard: int) -> DataFrame:
        own = index.filter(f"pmod(xxhash64(item, key), {shards}) = {shard}")
        return materialize(
            lookups.join(F.broadcast(own), "key")
            .filter(
                f"probe < 0 OR bit_count(print ^ stored) <= {search.hamming.radius}"
            )
            .withColumn("by_simhash", F.col("probe") > 0)
            .groupBy("doc", "item", "width", "by_simhash", F.expr("at DIV span"))
            .agg(
                F.expr("greatest(min(at - span + 1), 0) AS first"),
                F.expr("max(at + span - 1) AS last"),
            )
            .select(*_CANDIDATE_COLUMNS, "width")
        )

    return reduce(DataFrame.union, map(search_shard, range(shards)))


def _prepare_benchmark_items(
    benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    """The distinct items with their ``words``, and the ``width`` of their shingles.

    The ``span`` is the number of shingles in a stretch that is compared with the item.
    """
    distinct = benchmark.select("item_id", "text").distinct()
    worded = with_computed(distinct, words=tokenize_multilingual("text")).filter(
        "size(words) > 0"
    )
    sized = worded.selectExpr(
        "*", f"least(size(words), {search.shingle_words}) AS width"
    )
    span = f"int(size(words) + 2 * ({_MARGIN} + size(words) DIV 8) - width + 1) AS span"
    item = "xxhash64(item_id, text) AS item"
    return materialize(sized.selectExpr(item, "item_id", "words", "width", span))


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Each item's ``shingle`` and ``weight``: inverse item frequencies that sum to one."""
    distinct = F.array_distinct(_build_shingles(F.col("words"), F.col("width")))
    own = items.select("item", "width", "span", F.explode(distinct).alias("shingle"))
    rarity = own.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("rarity")
    )
    weighted = salted_join(own, rarity, ["shingle"], spread_by="item")
    share = "rarity / sum(rarity) OVER (PARTITION BY item) AS weight"
    return materialize(weighted.selectExpr("item", "width", "span", "shingle", share))


def _compute_similarities(hits: DataFrame) -> DataFrame:
    """``doc, item, similarity, first_word`` of the stretch that begins at each of a place's hits.

    As a stretch slides along, a hit counts from when it is the first of its shingle in the stretch
    until the stretch has passed it. A running total of these changes gives every similarity.
    """
    previous = F.lag("at").over(
        Window.partitionBy(*_CANDIDATE_COLUMNS, "shingle").orderBy("at")
    )
    counted = hits.withColumn("enters", F.greatest(previous, F.expr("at - span")) + 1)
    changes = counted.selectExpr(
        *_CANDIDATE_COLUMNS, "stack(2, enters, weight, at, -weight) AS (at, change)"
    )
    in_order = Window.partitionBy(*_CANDIDATE_COLUMNS).orderBy("at", F.desc("change"))
    held = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        changes.withColumn("similarity", F.round(held, _DECIMALS))
        .filter("change < 0")
        .selectExpr("doc", "item", "similarity", "at AS first_word", "by_simhash")
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, search: ContaminationConfig
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, search)
    weights = _compute_shingle_weights(items)
    index = _build_item_index(items, weights, search)
    candidates = _find_candidates(docs, index, search)
    places = candidates.groupBy("doc").agg(
        F.expr("collect_set(struct(item, first, last, by_simhash, width)) AS places")
    )
    suspects = docs.select(document_key().alias("doc"), "text").join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    texts = suspects.dropDuplicates(["doc"]).join(places, "doc")
    worded = with_computed(texts, words=tokenize_multilingual("text"))
    passage = F.expr("slice(words, first + 1, last - first + width)")
    passages = with_computed(
        worded.selectExpr("doc", "words", "inline(places)"), passage=passage
    )
    runs = F.posexplode(_build_shingles(F.col("passage"), F.col("width"))).alias(
        "at", "shingle"
    )
    found = materialize(
        passages.select(*_CANDIDATE_COLUMNS, runs).withColumn(
            "at", F.expr("first + at")
        )
    )

    hits = salted_join(found, weights, ["item", "shingle"], spread_by="doc")
    verified = _compute_similarities(hits).filter(
        F.col("similarity") >= search.threshold
    )
    best = materialize(
        verified.groupBy("doc", "item").agg(
            F.expr("max(similarity) AS similarity"),
            F.expr("max_by(first_word, struct(similarity, -first_word)) AS first_word"),
            F.expr("bool_or(by_simhash) AS by_simhash"),
        )
    )
    release(found, weights, index)
    return salted_join(best, items.select("item", "item_id"), ["item"], spread_by="doc")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """One row for each document and each item of ``benchmark`` (``item_id, text``) that it holds.

    The columns are ``doc_id``, ``item_id``, the ``similarity`` of the best stretch, its
    ``first_word``, from 0, that matches, and whether the leak was found ``by_simhash``. Of equally
    good stretches the first wins. Repeated rows of either table count once, and null ids are
    reported as null. An item without words matches nothing; one of a single word matches every text
    that has it, so leave out items that are mere phrases.
    """
    leaks = _match_benchmark_items(docs, benchmark, search)
    return leaks.select(
        "doc.doc_id", "item_id", "similarity", "first_word", "by_simhash"
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the ``n_items`` of :func:`find_leaks` and their best ``similarity``.

    Each row is judged by its own text, whatever its id. Without a leak, as for a null or empty text
    or an empty benchmark, the results are false, 0 and 0.
    """
    leaks = _match_benchmark_items(docs, benchmark, search).groupBy("doc")
    summary = materialize(
        leaks.agg(F.expr("count(*) n_items"), F.expr("max(similarity) similarity"))
    )
    rows = rename_passthrough_columns(docs, "doc_id", "text").withColumn(
        "doc", document_key()
    )
    marked = rows.join(broadcast_if_small(summary), "doc", "left").withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "similarity": F.coalesce("similarity", F.lit(0.0)),
        }
    )
    return restore_passthrough_columns(
        marked, docs, "contaminated", "n_items", "similarity"
    )
