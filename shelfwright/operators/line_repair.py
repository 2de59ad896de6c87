"""Repair lines whose name, maker or numeric fields contain unquoted commas.

Each line is split on commas, and each token is assigned a shape, such as "three digits and 円".
Lines with exactly eleven tokens provide the shape distribution of each field and the distribution
of cost-to-list-price ratios. For longer lines, dynamic programming finds the most likely in-order
alignment of tokens to fields. This does not need an image path as an anchor, and it parses
``473,274,283,964`` as the two amounts that give a typical margin.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once, null_to_empty
from shelfwright.scaling.rows import with_computed
from shelfwright.schema import RECORD_FIELDS

# Token kinds in priority order; the first matching pattern is used.
_KIND_PATTERNS = {
    "empty": r"\A\z",
    "number": r"\A[^0-9]?[0-9][0-9.]*+[^0-9]{0,2}\z",
    "path": r"\A/",
    "url": r"\A(?i:https?)://",
    "text": "",
}
# Per-field priors over token kinds, used for shapes not seen in that field in well-formed lines.
_NUMERIC_PRIORS = {"number": 0.8, "text": 0.1, "empty": 0.1}
_TEXT_PRIORS = {"text": 0.85, "number": 0.05, "empty": 0.1}
_FIELD_PRIORS = dict.fromkeys(RECORD_FIELDS, _NUMERIC_PRIORS) | {
    "part_no": _TEXT_PRIORS,
    "name": _TEXT_PRIORS,
    "image_url": {"path": 0.8, "url": 0.1, "empty": 0.1},
    "item_url": {"url": 0.8, "path": 0.1, "empty": 0.1},
    "maker": _TEXT_PRIORS,
}
# Text fields may contain commas anywhere; quantity fields only as thousands separators.
_TEXT_FIELDS = ("name", "maker")
_QUANTITY_FIELDS = ("list_price", "cost", "order_unit", "stock")

# These cannot be estimated from well-formed lines. Only their orders of magnitude matter.
_UNEXPECTED_KIND_PROB = 1e-4
_UNSEEN_SHAPE_PROB = 1e-4
_COMMA_IN_TEXT_PROB = 1e-2
_THOUSANDS_SEPARATOR_PROB = 0.3
_NUMBER_AFFIX_PROB = 3e-2
_EXTRA_FIELDS_PROB = 5e-3

# The shape of a plain integer is its digit count. Other short tokens are hashed with their digits
# normalized, and long tokens are hashed by kind only.
_MAX_DIGITS = 24
_SHORT_TOKEN_LENGTH = 8
_NUM_SHAPES = 1 << 15
# Cost-to-list-price ratios are binned on a log scale: four bins per power of ten, from 1e-4 to 1e4.
_MARGIN_STEPS = 4
_MAX_MARGIN = 16


def _extract_token_features(piece: Column) -> Column:
    """Return a token's ``kind``, ``shape`` and ``value``, as used by :class:`_TokenFeatures`."""
    kind = F.coalesce(
        *(
            F.when(piece.rlike(regex), i)
            for i, regex in enumerate(_KIND_PATTERNS.values())
        )
    )
    is_plain_int = piece.rlike(rf"\A[1-9][0-9]{{0,{_MAX_DIGITS - 1}}}\z")
    normalized = F.when(
        F.length(piece) <= _SHORT_TOKEN_LENGTH,
        F.regexp_replace(piece, "[1-9]|(?<!^)0", "9"),
    )

    def build_features(kind: Column) -> Column:
        hashed = (
            _MAX_DIGITS
            + 1
            + F.pmod(F.hash(kind, normalized), F.lit(_NUM_SHAPES - _MAX_DIGITS - 1))
        )
        value = F.regexp_extract(piece, "[0-9]+", 0).try_cast("double")
        return F.struct(
            kind.alias("kind"),
            F.when(is_plain_int, F.length(piece)).otherwise(hashed).alias("shape"),
            F.when(kind == list(_KIND_PATTERNS).index("number"), value)
            .otherwise(0.0)
            .alias("value"),
        )

    return bind_once(kind, build_features)


# Boolean features used to decide whether a comma next to a token is part of a field.
_ROLE_PATTERNS = {
    "opens_number": r"\A[^0-9]{0,3}[1-9][0-9]{0,2}\z",
    "is_group": r"\A[0-9]{3}\z",
    "closes_number": r"\A[0-9]{3}(?![0-9])",
    "ends_in_digit": r"[0-9]\z",
    "starts_no_field": r"\A(?: [^0-9]|0[0-9]{2}[^0-9.])",
}


class _TokenFeatures(NamedTuple):
    """Feature matrices for lines of equal token count: one row per line, one column per token."""

    kind: np.ndarray
    shape: np.ndarray
    value: np.ndarray
    opens_number: np.ndarray
    is_group: np.ndarray
    closes_number: np.ndarray
    ends_in_digit: np.ndarray
    starts_no_field: np.ndarray


def _shift_left(values: np.ndarray, steps: int) -> np.ndarray:
    """Shift columns left by ``steps``. Values that wrap around are never selected."""
    return np.roll(values, -steps, axis=1)


@dataclass(frozen=True)
class LineModel:
    """Frequency model of well-formed lines: counts by field and shape, and by margin bin."""

    shapes: np.ndarray
    margins: np.ndarray

    def _likelihoods(self, tokens: _TokenFeatures) -> dict[str, np.ndarray]:
        """Return the likelihood of each token under each field, with Witten-Bell smoothing."""
        unseen_shape_prob = np.where(
            tokens.kind == list(_KIND_PATTERNS).index("empty"), 1, _UNSEEN_SHAPE_PROB
        )
        likelihoods = {}
        for field, counts in zip(RECORD_FIELDS, self.shapes):
            priors = np.array(
                [
                    _FIELD_PRIORS[field].get(kind, _UNEXPECTED_KIND_PROB)
                    for kind in _KIND_PATTERNS
                ]
            )
            prior_weight = np.count_nonzero(counts) + 1
            pseudocounts = prior_weight * priors[tokens.kind] * unseen_shape_prob
            likelihoods[field] = (counts[tokens.shape] + pseudocounts) / (
                counts.sum() + prior_weight
            )
        return likelihoods

    def _numbers(
        self, tokens: _TokenFeatures, field: str
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the token count, score and value of comma-grouped numbers at each start token."""
        counts = self.shapes[RECORD_FIELDS.index(field)]
        length_probs = (
            _THOUSANDS_SEPARATOR_PROB
            * (counts[: _MAX_DIGITS + 1] + 0.1)
            / (counts.sum() + 1)
        )
        can_extend = tokens.opens_number
        value = tokens.value
        for groups in range(1, _MAX_DIGITS // 3):
            if not (
                valid := can_extend & _shift_left(tokens.closes_number, groups)
            ).any():
                return
            value = np.where(valid, value, 1) * 1000
            value += np.where(valid, _shift_left(tokens.value, groups), 0)
            digits = np.minimum(np.log10(value).astype(int) + 1, _MAX_DIGITS)
            is_plain_int = (tokens.shape <= _MAX_DIGITS) & _shift_left(
                tokens.is_group, groups
            )
            score = np.log(
                length_probs[digits] * np.where(is_plain_int, 1, _NUMBER_AFFIX_PROB)
            )
            yield groups + 1, np.where(valid, score, -np.inf), value
            can_extend = can_extend & _shift_left(tokens.is_group, groups)

    def _margin_score(self, price: np.ndarray, cost: np.ndarray) -> np.ndarray:
        """Return the margin's log-likelihood ratio, or 0 unless both amounts are finite and > 0."""
        bins = np.arange(-_MAX_MARGIN, _MAX_MARGIN + 1)
        counts = self.margins + 0.5 ** np.abs(bins + 1)
        valid = (price > 0) & (cost > 0) & np.isfinite(price + cost)
        ratio = np.where(valid, cost, 1) / np.where(valid, price, 1)
        bin_idx = np.floor(_MARGIN_STEPS * np.log10(ratio)).astype(int) + _MAX_MARGIN
        return np.where(
            valid, np.log(counts / counts.mean()).take(bin_idx, mode="clip"), 0
        )

    def field_bounds(self, tokens: _TokenFeatures) -> np.ndarray:
        """Return, per line, the start token of each field followed by the record's end offset.

        ``best`` holds the highest score of the fields so far for each number of tokens consumed.
        List price and cost are handled in one step because they are scored jointly.
        """
        num_lines, num_tokens = tokens.kind.shape
        likelihoods = self._likelihoods(tokens)
        positions = np.arange(num_tokens + 1)
        best = np.tile(np.where(positions == 0, 0, -np.inf), (num_lines, 1))
        backpointers = []

        def get_candidates(field: str) -> list[tuple[int, np.ndarray, np.ndarray]]:
            grouped = self._numbers(tokens, field) if field in _QUANTITY_FIELDS else ()
            return [(1, np.log(likelihoods[field]), tokens.value), *grouped]

        for field in RECORD_FIELDS:
            if field in _TEXT_FIELDS:
                best, start = _extend_paths_by_text(
                    best, np.log(likelihoods[field]), _score_continuations(tokens)
                )
            elif field == "list_price":
                continue
            elif field == "cost":
                pairs = product(get_candidates("list_price"), get_candidates("cost"))
                candidates = (
                    (
                        (n, m),
                        price_score
                        + _shift_left(cost_score, n)
                        + self._margin_score(price, _shift_left(cost, n)),
                    )
                    for (n, price_score, price), (m, cost_score, cost) in pairs
                )
                best, start = _extend_paths(best, candidates, fields=2)
            else:
                best, start = _extend_paths(
                    best, (((n,), score) for n, score, _ in get_candidates(field))
                )
            backpointers.append(start)

        extra_scores = np.log(np.mean(list(likelihoods.values()), axis=0))
        best[:, :-1] += (
            np.log(_EXTRA_FIELDS_PROB)
            + np.cumsum(extra_scores[:, ::-1], axis=1)[:, ::-1]
        )
        bounds = best.argmax(axis=1)[:, None]
        for start in reversed(backpointers):
            bounds = np.hstack([start[np.arange(num_lines), bounds[:, 0]], bounds])
        return bounds


def _score_continuations(tokens: _TokenFeatures) -> np.ndarray:
    """Score each token as the continuation of a text field, as in "Co., Ltd." or "1,000枚"."""
    is_text = tokens.kind == list(_KIND_PATTERNS).index("text")
    is_plausible = is_text | (
        tokens.closes_number & _shift_left(tokens.ends_in_digit, -1)
    )
    shape_prob = np.where(
        tokens.starts_no_field, np.sqrt(_UNSEEN_SHAPE_PROB), _UNSEEN_SHAPE_PROB
    )
    return np.log(
        _COMMA_IN_TEXT_PROB
        * np.where(is_plausible, 1, _UNEXPECTED_KIND_PROB)
        * shape_prob
    )


def _extend_paths(
    best: np.ndarray,
    candidates: Iterator[tuple[tuple[int, ...], np.ndarray]],
    fields: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``best`` with ``(lengths, score)`` candidates; return new scores and field starts."""
    extended = np.full_like(best, -np.inf)
    starts = np.zeros((*best.shape, fields), int)
    for lengths, score in candidates:
        *offsets, span = np.cumsum([0, *lengths])
        totals = best[:, :-span] + score[:, : 1 - span or None]
        line, start = np.nonzero(totals > extended[:, span:])
        extended[line, start + span] = best[line, start] + score[line, start]
        starts[line, start + span] = start[:, None] + offsets
    return extended, starts


def _extend_paths_by_text(
    best: np.ndarray, start_scores: np.ndarray, continuation_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend ``best`` with a field of any token count, in linear time using a running maximum."""
    cum_scores = np.cumsum(continuation_scores, axis=1)
    entry_scores = best[:, :-1] + start_scores - cum_scores
    running_max = np.maximum.accumulate(entry_scores, axis=1)
    max_indices = np.where(
        entry_scores == running_max, np.arange(entry_scores.shape[1]), 0
    )
    starts = np.insert(np.maximum.accumulate(max_indices, axis=1), 0, 0, axis=1)
    return np.insert(running_max + cum_scores, 0, -np.inf, axis=1), starts[..., None]


def _with_tokens(lines: DataFrame) -> DataFrame:
    return with_computed(lines, _pieces=F.split("line_text", ","))


def fit_line_model(lines: DataFrame) -> LineModel:
    """Fit shape and margin counts on the rows whose ``line_text`` has exactly ten commas.

    The model has a fixed size regardless of the input row count. If there are no such rows, it
    falls back to the field priors.
    """
    well_formed = _with_tokens(lines.select("line_text")).filter(
        F.size("_pieces") == len(RECORD_FIELDS)
    )
    price_idx, cost_idx = (
        RECORD_FIELDS.index(field) for field in ("list_price", "cost")
    )
    ratio = f"try_divide(pieces[{cost_idx}].value, pieces[{price_idx}].value)"
    raw_bin = f"{_MARGIN_STEPS} * log10({ratio}) + {_MAX_MARGIN}"
    margin_bin = (
        f"nvl2({raw_bin}, int(least(greatest({raw_bin}, 0), {2 * _MAX_MARGIN})), NULL)"
    )
    observations = with_computed(
        well_formed, pieces=F.transform("_pieces", _extract_token_features)
    ).selectExpr(f"posexplode(pieces.shape || array({margin_bin})) AS (field, shape)")
    frequencies = (
        observations.filter("shape IS NOT NULL")
        .groupBy("field", "shape")
        .count()
        .toArrow()
    )
    field, shape, count = (column.to_numpy() for column in frequencies.columns)
    counts = np.zeros((len(RECORD_FIELDS) + 1, _NUM_SHAPES))
    counts[field, shape] = count
    return LineModel(counts[:-1], counts[-1, : 2 * _MAX_MARGIN + 1])


def repair_lines(lines: DataFrame, model: LineModel) -> DataFrame:
    """Return the rows whose ``line_text`` has at least ten commas, with their recovered fields.

    Commas and whitespace within fields are preserved, and empty fields are ''. Joining the fields
    with commas reproduces the line, or a prefix of it if it has extra fields. The result is
    deterministic for a given text, and the time per line is linear in its length.
    """

    @F.arrow_udf("array<int>")
    def predict_bounds(features: pa.Array) -> pa.Array:
        sizes = features.value_lengths().to_numpy()
        bounds = np.tile(
            np.arange(len(RECORD_FIELDS) + 1, dtype=np.int32), (len(sizes), 1)
        )
        for size in np.unique(sizes[sizes > 0]):
            arrays = features.filter(sizes == size).flatten().flatten()
            columns = (
                array.to_numpy(zero_copy_only=False).reshape(-1, size)
                for array in arrays
            )
            bounds[sizes == size] = model.field_bounds(_TokenFeatures(*columns))
        return pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * bounds.shape[1], bounds.ravel()
        )

    def extract_all_features(piece: Column) -> Column:
        roles = (
            piece.rlike(pattern).alias(role) for role, pattern in _ROLE_PATTERNS.items()
        )
        return bind_once(
            _extract_token_features(piece),
            lambda base: F.struct(base.kind, base.shape, base.value, *roles),
        )

    repairable = _with_tokens(lines).filter(F.size("_pieces") >= len(RECORD_FIELDS))
    ambiguous_tokens = F.expr(
        f"if(size(_pieces) > {len(RECORD_FIELDS)}, _pieces, array())"
    )
    featurized = with_computed(
        repairable, _facts=F.transform(ambiguous_tokens, extract_all_features)
    )
    aligned = featurized.withColumn("_at", predict_bounds("_facts"))
    fields = {
        field: F.expr(
            f"array_join(slice(_pieces, _at[{n}] + 1, _at[{n + 1}] - _at[{n}]), ',')"
        )
        for n, field in enumerate(RECORD_FIELDS)
    }
    return aligned.withColumns(fields).drop("_pieces", "_facts", "_at")


def build_labelled_lines(records: DataFrame) -> DataFrame:
    """Replace the fields with their joined ``line_text`` and the ground-truth array ``truth``."""
    truth = F.array(
        *(F.translate(null_to_empty(field), "\r\n", "") for field in RECORD_FIELDS)
    )
    labelled = records.withColumn("truth", truth).drop(*RECORD_FIELDS)
    return labelled.withColumn("line_text", F.array_join("truth", ","))


def repair_accuracy(repaired: DataFrame) -> DataFrame:
    """Compute the exact-match rate (``share``) of repaired :func:`build_labelled_lines` rows.

    Returns a row for 'all' lines, for lines with a comma in 'any' field, and for each such field.
    """
    comma_fields = (
        f"if(contains(truth[{i}], ','), '{field}', NULL)"
        for i, field in enumerate(RECORD_FIELDS)
    )
    evaluated = repaired.filter("truth IS NOT NULL").selectExpr(
        f"truth = array({', '.join(RECORD_FIELDS)}) AS restored",
        f"array_compact(array({', '.join(comma_fields)})) AS fields",
    )
    categories = F.expr(
        "explode(if(size(fields) > 0, array('all', 'any'), array('all')) || fields)"
    )
    return (
        evaluated.withColumn("comma_in", categories)
        .groupBy("comma_in")
        .agg(F.expr("count(*) AS lines"), F.expr("count_if(restored) AS restored"))
        .selectExpr("*", "restored / lines AS share")
    )
