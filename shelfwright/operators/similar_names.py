"""Find near-duplicate product names per maker using an exact Jaccard join on character trigrams.

Candidates come from prefix filtering with length and position bounds (Xiao et al., WWW 2008). With
trigrams ordered by ascending frequency, the prefixes of two similar names must overlap. A 64-bit
signature then prunes most of those pairs before scoring (Sandes, Teodoro and Melo, 2017).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.functions.text import normalize_text, ngrams, remove_whitespace
from shelfwright.scaling.keyed import shuffled_join
from shelfwright.scaling.rows import with_computed
from shelfwright.scaling.sizes import repartition_if_needed
from shelfwright.storage import materialize

MIN_SIMILARITY = 0.8
GRAM_SIZE = 3

# High fan-out joins are salted at a much lower row count than plain lookup joins.
_ROWS_PER_SALT = 500
# Prevents floating-point error in the bounds from pruning a pair exactly at the threshold.
_EPSILON = 1e-9


def _name_ngrams(name_col: str) -> Column:
    return ngrams(F.col(name_col), GRAM_SIZE)


def _build_prefix_index(names: DataFrame, threshold: float) -> DataFrame:
    """Return each name's rarest trigrams with their ``rank``, excluding any unique to that name."""
    with_ngrams = with_computed(
        repartition_if_needed(names, "name_id"), grams=_name_ngrams("name")
    )
    tokens = with_ngrams.selectExpr("*", "explode(grams) AS gram").selectExpr(
        "name_id", "size(grams) AS size", "xxhash64(maker, gram) AS token"
    )
    shared_tokens = (
        tokens.groupBy("token").agg(F.expr("count(*) AS names")).filter("names > 1")
    )
    frequency_window = Window.partitionBy("name_id").orderBy("names", "token")
    name_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unshared_count = F.col("size") - F.count("*").over(name_window)
    ranked = shuffled_join(
        tokens, shared_tokens, ["token"], spread_by="name_id"
    ).select(
        "token",
        "name_id",
        "size",
        unshared_count.alias("unshared"),
        (unshared_count + F.row_number().over(frequency_window) - 1).alias("rank"),
        F.expr("bit_xor(shiftleft(1L, int(token & 63)))")
        .over(name_window)
        .alias("signature"),
    )
    return ranked.filter(f"size - rank >= size * {threshold - _EPSILON}D")


def _generate_candidate_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return the name ID pairs ``a, b`` that may meet the threshold; ``b`` is the shorter name."""
    prefixes = materialize(_build_prefix_index(names, threshold))
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    prefix_struct = "struct(name_id, size, unshared, rank, signature)"
    short_prefixes = prefixes.filter(f"size - rank >= size * {2 * min_overlap_ratio}D")
    joined = shuffled_join(
        prefixes.selectExpr("token", f"{prefix_struct} AS a"),
        short_prefixes.selectExpr("token", f"{prefix_struct} AS b"),
        ["token"],
        spread_by="a.name_id",
        rows_per_salt=_ROWS_PER_SALT,
    )
    min_difference = "a.unshared + b.unshared + bit_count(a.signature ^ b.signature)"
    max_overlap = f"least(a.size - a.rank, b.size - b.rank, (a.size + b.size - ({min_difference})) DIV 2)"
    candidates = joined.filter(
        f"{max_overlap} >= (a.size + b.size) * {min_overlap_ratio}D"
    ).filter("b.size < a.size OR b.size = a.size AND b.name_id < a.name_id")
    return candidates.selectExpr("a.name_id AS a", "b.name_id AS b").distinct()


def _score_pairs(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Return ``maker``, both names and the exact Jaccard ``similarity`` of each candidate pair."""
    for side in "ab":
        name_lookup = names.selectExpr(
            f"name_id AS {side}", f"struct(maker, name) AS of_{side}"
        )
        pairs = shuffled_join(pairs, name_lookup, [side], spread_by=F.struct("a", "b"))
    # Token hashes can collide across makers, so compare the makers explicitly.
    pairs = pairs.filter("of_a.maker = of_b.maker")
    with_ngrams = with_computed(
        pairs, grams_a=_name_ngrams("of_a.name"), grams_b=_name_ngrams("of_b.name")
    )
    jaccard = F.expr(
        "size(array_intersect(grams_a, grams_b)) / size(array_union(grams_a, grams_b))"
    )
    scored = with_computed(with_ngrams, similarity=jaccard)
    return scored.selectExpr(
        "of_a.maker", "of_a.name AS a", "of_b.name AS b", "similarity"
    )


def _expand_to_jan_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Expand each name pair into the JAN pairs of the products with those names."""
    for side in "ab":
        jans = products.selectExpr("maker", f"name AS {side}", f"jan AS jan_{side}")
        pairs = shuffled_join(
            jans,
            pairs,
            ["maker", side],
            spread_by=f"jan_{side}",
            rows_per_salt=_ROWS_PER_SALT,
        )
    return pairs.filter("a != b OR jan_a < jan_b").selectExpr(
        "least(jan_a, jan_b) AS jan_a",
        "greatest(jan_a, jan_b) AS jan_b",
        "maker",
        "similarity",
    )


def find_similar_names(
    products: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all same-maker pairs ``jan_a < jan_b`` whose names meet the Jaccard ``threshold``.

    ``products`` must have one row per JAN. Character width, case and whitespace are ignored. Names
    are deduplicated before comparison and expanded back to their JANs at the end.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    normalized_name = remove_whitespace(normalize_text(F.col("name"))).alias("name")
    products = materialize(
        products.filter("maker != ''").select("jan", "maker", normalized_name)
    )
    name_counts = (
        products.filter(F.length("name") >= GRAM_SIZE).groupBy("maker", "name").count()
    )
    names = materialize(
        name_counts.withColumn("name_id", F.monotonically_increasing_id())
    )
    scored = _score_pairs(
        materialize(_generate_candidate_pairs(names, threshold)), names
    )
    exact_duplicates = names.filter("count > 1").selectExpr(
        "maker", "name AS a", "name AS b", "1D"
    )
    similar_pairs = materialize(
        scored.filter(F.col("similarity") >= threshold).union(exact_duplicates)
    )
    return _expand_to_jan_pairs(similar_pairs, products)
