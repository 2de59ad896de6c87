"""Column expressions that extract elements, attributes and text from browser-serialised HTML.

A selector is ``tag``, ``.class`` or ``tag.class``. Serialised HTML has balanced tags, so an element
ends at its matching closing tag. All tags on a page are matched at once by nesting depth: when
sorted by depth, each opening tag is followed by its closing tag. This works at any depth, without
a DOM or a Python UDF. Regex fast paths skip this step for elements with no nested element of the
same name, which end at the next such tag, and for typical cards, which nest only a few of them.

Apply :func:`clean_markup` to a page before any other function.
"""

import re
from collections.abc import Callable, Sequence
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once, replace

# Lookbehinds require a bounded length, so tag names over 100 characters are not matched.
_TAG_NAME = r"[a-zA-Z][\w:-]{0,99}"
_TAG_REST = r"""(?:>|(?:[^<>="']+|=\s*(?:"[^"]*"|'[^']*')?)*+>)"""
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s>]*)"""
# A lookbehind requires a maximum length, but only scans as far back as needed.
_ANY_LENGTH = "{0,9999999}"
_ENTITY = r"\A&(#[0-9]{1,9}|#[xX][0-9a-fA-F]{1,8}|[A-Za-z0-9]+);"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SCRIPT_OR_STYLE = r"<(script|style)[\s>].*?(?:</\1\s*>|\z)"
# Matches everything after an opening tag up to the next tag of the same name.
_UP_TO_SAME_NAME_TAG = r"[^<]*+(?:<(?!/?(?i:\2)[\s/>])[^<]*+)*+"
# Maximum same-name nesting for the regex fast path; deeper nesting uses depth-based matching.
_MAX_SHALLOW_DEPTH = 8
# Elements that have no closing tag.
_VOID_ELEMENTS = "area base br col embed hr img input link meta source track wbr"
_TAG, _NAME, _CONTENT = 1, 2, 4


def _opening_tag_pattern(selector: str) -> str:
    """Build a regex ending with the selector's opening tag. Capture groups: tag, tag name, quote.

    It matches the class name first and finds the tag with a lookbehind, because the JVM scans for
    a literal prefix many times faster than it tries a pattern at every position.
    """
    tag, _, css_class = selector.partition(".")
    name = rf"({f'(?i:{tag})' if tag else _TAG_NAME})(?=[\s/>])"
    if not css_class:
        return rf"(<{name}{_TAG_REST})()"
    css_class = re.escape(css_class)
    full_tag = f"(?=(<{_TAG_NAME}{_TAG_REST}))"
    class_attribute = rf"<{name}[^<]{_ANY_LENGTH}?\s(?i:class)\s{{0,9}}=\s{{0,9}}"
    preceding_classes = rf"""(?:(["'])(?:[^"'<]{_ANY_LENGTH}\s)??)?"""
    following_classes = r"""(?:[^"'<]*\3)?+"""
    prefix = full_tag + class_attribute + preceding_classes
    return rf"""{css_class}(?=[\s"'>])(?<={prefix}{css_class}){following_classes}{_TAG_REST}"""


def _escape_attribute_brackets(html: Column) -> Column:
    """Escape every '<' inside an attribute value as an HTML entity."""

    def escape_token(token: Column) -> Column:
        is_hidden = token.rlike(r"\A<(?:!--|(?:script|style)[\s>])")
        escaped_tag = F.concat(
            F.lit("<"), replace(F.substr(token, F.lit(2)), "<", "&lt;")
        )
        return F.when(token.startswith("<") & ~is_hidden, escaped_tag).otherwise(token)

    token_pattern = f"{_COMMENT}|{_SCRIPT_OR_STYLE}|<{_TAG_NAME}{_TAG_REST}|[^<]+|<"
    escaped_html = F.array_join(
        F.transform(F.regexp_extract_all(html, F.lit(token_pattern), 0), escape_token),
        "",
    )
    return F.when(
        html.rlike(r"""=\s*+(?:"[^"<]*+|'[^'<]*+)<"""), escaped_html
    ).otherwise(html)


def clean_markup(html: Column) -> Column:
    """Remove comments, scripts and style sheets, and escape any '<' inside a tag."""

    def remove_hidden_content(page: Column) -> Column:
        return (
            F.when(
                page.contains("<script") | page.contains("<style"),
                F.regexp_replace(page, f"{_COMMENT}|{_SCRIPT_OR_STYLE}", ""),
            )
            .when(page.contains("<!--"), F.regexp_replace(page, _COMMENT, ""))
            .otherwise(page)
        )

    return bind_once(_escape_attribute_brackets(html), remove_hidden_content)


def find_all_tags(markup: Column, selector: str) -> Column:
    """Return the opening tags of all matching elements, in document order."""
    return F.regexp_extract_all(markup, F.lit(_opening_tag_pattern(selector)), _TAG)


def find_first_tag(markup: Column, selector: str) -> Column:
    """Return the opening tag of the first matching element, or null."""
    first_match = F.regexp_extract(markup, _opening_tag_pattern(selector), _TAG)
    return bind_once(first_match, lambda tag: F.when(tag != "", tag))


def _pack_ints(high: Column, low: Column) -> Column:
    """Pack two ints into a bigint ordered by ``high``; bigints sort much faster than structs."""
    return F.shiftleft(high.cast("bigint"), 32) + low


def _unpack_high(packed: Column) -> Column:
    return F.shiftright(packed, 32).cast("int")


def _unpack_low(packed: Column) -> Column:
    return packed.bitwiseAND(2**31 - 1).cast("int")


def _marker_segment_index(marker: Column) -> Column:
    """Return a marker's segment index. Markers encode ``2 * index``, plus 1 for a closing tag."""
    return F.shiftright(_unpack_low(marker), 1)


def _find_indices(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(predicate(value), i))
    )


def _sort_markers_by_depth(markers: Column, *, closing_inside: bool) -> Column:
    """Return the marker indices, sorted by nesting depth and then by position.

    Depth is computed without a loop: the k-th opening marker, at index i, is preceded by i - k
    closing markers. With ``closing_inside``, a closing marker gets the depth of the element it
    closes.
    """
    opening_indices, closing_indices = (
        _find_indices(markers, lambda marker: marker % 2 == parity) for parity in (0, 1)
    )
    sort_keys = F.concat(
        F.transform(opening_indices, lambda i, k: _pack_ints(2 * k - i + 1, i)),
        F.transform(
            closing_indices,
            lambda i, k: _pack_ints(i - 2 * k - int(not closing_inside), i),
        ),
    )
    return F.transform(F.sort_array(sort_keys), _unpack_low)


def _with_elements(
    markup: Column, opening_pattern: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(pieces, spans)`` for the elements whose opening tag matches the pattern.

    ``pieces`` holds the segments of the markup, split before every tag with the same name as a
    matching element. ``spans`` holds each element's packed start and exclusive end segment
    indices, in document order.
    """

    def match_tags(pieces: Column, tag_names: Column) -> Column:
        def build_marker(piece: Column, i: Column) -> Column:
            name = F.lower(F.regexp_extract(piece, rf"\A</?({_TAG_NAME})", 1))
            name_id = F.when(
                F.size(tag_names) > 1, F.array_position(tag_names, name)
            ).otherwise(1)
            return _pack_ints(name_id, 2 * i + piece.startswith("</").cast("int"))

        def build_span(marker: Column, next_marker: Column) -> Column:
            is_closed = (
                (next_marker % 2 == 1)
                & (_unpack_high(next_marker) == _unpack_high(marker))
                & (next_marker > marker)
            )
            is_void = F.array_contains(
                F.split(F.lit(_VOID_ELEMENTS), " "),
                F.get(tag_names, _unpack_high(marker) - 1),
            )
            end = F.when(is_void, _marker_segment_index(marker)).when(
                is_closed, _marker_segment_index(next_marker)
            )
            is_match = (marker % 2 == 0) & F.regexp_like(
                pieces[_marker_segment_index(marker)], opening_pattern
            )
            return F.when(
                is_match,
                _pack_ints(
                    _marker_segment_index(marker), end.otherwise(F.size(pieces))
                ),
            )

        def build_spans(markers: Column) -> Column:
            markers_by_depth = F.transform(
                _sort_markers_by_depth(markers, closing_inside=True),
                lambda i: markers[i],
            )

            def pair_adjacent(sorted_markers: Column) -> Column:
                return F.transform(
                    sorted_markers,
                    lambda marker, i: build_span(marker, F.get(sorted_markers, i + 1)),
                )

            return bind_once(markers_by_depth, pair_adjacent)

        spans = bind_once(F.sort_array(F.transform(pieces, build_marker)), build_spans)
        return func(pieces, F.sort_array(F.array_compact(spans)))

    def split_and_match(tag_names: Column) -> Column:
        split_pattern = F.concat(
            F.lit("(?=</?(?i:"), F.array_join(tag_names, "|"), F.lit(r")[\s/>])")
        )
        return bind_once(
            F.split(markup, split_pattern), lambda pieces: match_tags(pieces, tag_names)
        )

    tag_names = F.transform(
        F.regexp_extract_all(markup, opening_pattern, _NAME), lambda name: F.lower(name)
    )
    return bind_once(F.array_distinct(tag_names), split_and_match)


def _join_segments(pieces: Column, start: Column, end: Column) -> Column:
    """Concatenate the segments from ``start`` to ``end`` (exclusive) and strip the leading tag."""
    joined = F.array_join(F.slice(pieces, start + 1, end - start), "")
    return F.regexp_extract(joined, rf"(?s)\A</?{_TAG_NAME}{_TAG_REST}(.*)", 1)


def _marked_content_pattern(selector: str) -> str:
    """Build a regex capturing '>' and an element's content, if the next same-name tag closes it.

    Otherwise, or if the element might be void, the group ends in '<' to signal that depth-based
    tag matching is required.
    """
    if selector.partition(".")[0].lower() in ("", *_VOID_ELEMENTS.split()):
        return rf"{_opening_tag_pattern(selector)}(?<=(<)[^<]{_ANY_LENGTH})"
    return rf"{_opening_tag_pattern(selector)}(?<=(?=(>{_UP_TO_SAME_NAME_TAG}(?:<(?!/))?))>)"


def _needs_tag_matching(marked: Column) -> Column:
    return marked.endswith("<")


def _strip_marker(marked: Column) -> Column:
    return F.substr(marked, F.lit(2))


def extract_first_contents(markup: Column, selectors: Sequence[str]) -> Column:
    """For each selector, return the inner HTML of the first matching element, or null."""

    def extract_first(pieces: Column, spans: Column) -> Column:
        return bind_once(
            F.get(spans, 0),
            lambda span: _join_segments(pieces, _unpack_high(span), _unpack_low(span)),
        )

    def resolve_content(marked: Column, opening_pattern: Column) -> Column:
        nested_content = F.when(
            _needs_tag_matching(marked),
            _with_elements(markup, opening_pattern, extract_first),
        )
        return nested_content.when(marked != "", _strip_marker(marked))

    marked = (
        F.regexp_extract(markup, _marked_content_pattern(selector), _CONTENT)
        for selector in selectors
    )
    return F.zip_with(
        F.array(*marked),
        F.lit(list(map(_opening_tag_pattern, selectors))),
        resolve_content,
    )


def extract_first_content(markup: Column, selector: str) -> Column:
    """Return the inner HTML of the first matching element, or null."""
    return bind_once(
        markup, lambda bound_markup: extract_first_contents(bound_markup, [selector])[0]
    )


def extract_all_contents(markup: Column, selector: str) -> Column:
    """Return the inner HTML of all matching elements, including nested ones, in document order."""

    def extract_contents(pieces: Column, spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: _join_segments(pieces, _unpack_high(span), _unpack_low(span)),
        )

    def resolve_contents(marked: Column) -> Column:
        nested_contents = _with_elements(
            markup, F.lit(_opening_tag_pattern(selector)), extract_contents
        )
        flat_contents = F.transform(marked, _strip_marker)
        return F.when(F.exists(marked, _needs_tag_matching), nested_contents).otherwise(
            flat_contents
        )

    return bind_once(
        F.regexp_extract_all(
            markup, F.lit(_marked_content_pattern(selector)), _CONTENT
        ),
        resolve_contents,
    )


def _shallow_element_pattern(selector: str) -> str:
    """Build a regex for a closed element with same-name nesting up to ``_MAX_SHALLOW_DEPTH``."""
    content_pattern = _UP_TO_SAME_NAME_TAG
    for _ in range(_MAX_SHALLOW_DEPTH):
        content_pattern = rf"{_UP_TO_SAME_NAME_TAG}(?:<(?!/){content_pattern}</{_UP_TO_SAME_NAME_TAG})*+"
    return rf"{_opening_tag_pattern(selector)}({content_pattern})</"


def extract_own_contents(markup: Column, selector: str) -> Column:
    """Return each match's inner HTML, excluding nested matches so no markup is returned twice.

    If the fast-path regex finds as many elements as there are opening tags, no match is unclosed
    or nested inside another.
    """
    tag_names = F.regexp_extract_all(
        markup, F.lit(_opening_tag_pattern(selector)), _NAME
    )

    def resolve_contents(shallow_contents: Column) -> Column:
        def can_use_fast_path(names: Column) -> Column:
            has_void = F.exists(
                names, lambda name: F.lower(name).isin(_VOID_ELEMENTS.split())
            )
            return (F.array_size(names) == F.array_size(shallow_contents)) & ~has_void

        fallback = _extract_own_contents_by_depth(markup, selector)
        return F.when(
            bind_once(tag_names, can_use_fast_path), shallow_contents
        ).otherwise(fallback)

    return bind_once(
        F.regexp_extract_all(
            markup, F.lit(_shallow_element_pattern(selector)), _CONTENT
        ),
        resolve_contents,
    )


def _extract_own_contents_by_depth(markup: Column, selector: str) -> Column:
    """Compute :func:`extract_own_contents` for arbitrary markup using depth-based matching.

    Element boundaries split the markup into fragments. When sorted by depth, the fragments of an
    element are contiguous, starting with the one that opens it.
    """

    def assemble_contents(
        pieces: Column, markers: Column, depth_order: Column, group_starts: Column
    ) -> Column:
        def extract_fragment(i: Column) -> Column:
            return _join_segments(
                pieces,
                _marker_segment_index(markers[i]),
                _marker_segment_index(markers[i + 1]),
            )

        def join_fragments(group_start: Column, group_index: Column) -> Column:
            length = (
                F.coalesce(F.get(group_starts, group_index + 1), F.size(depth_order))
                - group_start
            )
            text = F.array_join(
                F.transform(
                    F.slice(depth_order, group_start + 1, length), extract_fragment
                ),
                "",
            )
            return F.struct(depth_order[group_start].alias("place"), text.alias("text"))

        return F.sort_array(F.transform(group_starts, join_fragments))["text"]

    def group_by_element(pieces: Column, markers: Column) -> Column:
        def split_into_groups(depth_order: Column) -> Column:
            group_starts = _find_indices(depth_order, lambda i: markers[i] % 2 == 0)
            return bind_once(
                group_starts,
                lambda starts: assemble_contents(pieces, markers, depth_order, starts),
            )

        return bind_once(
            _sort_markers_by_depth(markers, closing_inside=False), split_into_groups
        )

    def extract_contents(pieces: Column, spans: Column) -> Column:
        boundaries = F.transform(
            spans,
            lambda span: F.array(2 * _unpack_high(span), 2 * _unpack_low(span) + 1),
        )
        return bind_once(
            F.sort_array(F.flatten(boundaries)),
            lambda markers: group_by_element(pieces, markers),
        )

    return _with_elements(
        markup, F.lit(_opening_tag_pattern(selector)), extract_contents
    )


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.lpad(F.hex(code_point), 8, "0"))
    return F.when(is_valid, F.decode(utf32, "UTF-32")).when(~is_valid, "\ufffd")


def _lookup_named_entity(name: Column) -> Column:
    """Return the value of a named entity, or null if it is unknown.

    The lookup table is searched from the end, so the most common entities are placed last.
    """
    entity_names = sorted(
        (n[:-1] for n in html5 if n.endswith(";")), key=lambda n: n in name2codepoint
    )
    lookup_table = "".join(
        f"&{n};{html5[n + ';'].encode().hex()}" for n in entity_names
    )
    suffix = F.call_function(
        "substring_index", F.lit(lookup_table), F.format_string("&%s;", name), F.lit(-1)
    )
    return F.unhex(
        F.regexp_substr(F.substring_index(suffix, "&", 1), F.lit(".+"))
    ).cast("string")


def _decode_leading_entity(piece: Column) -> Column:
    def decode_entity(name: Column) -> Column:
        hex_value = F.when(
            name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 8), 16, 10)
        )
        code_point = hex_value.otherwise(F.substring(name, 2, 9))
        decoded_numeric = F.when(
            name.startswith("#"),
            bind_once(code_point.cast("bigint"), _decode_code_point),
        )
        return decoded_numeric.when(name != "", _lookup_named_entity(name))

    decoded = bind_once(F.regexp_extract(piece, _ENTITY, 1), decode_entity)
    return F.coalesce(F.concat(decoded, F.regexp_replace(piece, _ENTITY, "")), piece)


def unescape(text: Column) -> Column:
    """Decode numeric and named entities in a single pass, leaving unknown ones unchanged."""

    def decode(value: Column) -> Column:
        pieces = F.transform(F.split(value, "(?=&)"), _decode_leading_entity)
        return F.when(value.contains("&"), F.array_join(pieces, "")).otherwise(value)

    return bind_once(text, decode)


def text_of(markup: Column) -> Column:
    """Strip tags and decode entities, preserving whitespace."""
    return unescape(F.regexp_replace(markup, rf"<[/!?]?(?>{_TAG_NAME}){_TAG_REST}", ""))


def get_attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of an opening tag's attribute, or null if it is missing."""
    name_pattern = rf"(?i:{re.escape(name)})(?=[\s=/>])"
    prefix_pattern = rf"\A<{_TAG_NAME}\s++(?:(?!{name_pattern})[^\s=>]+(?:\s*=\s*{_ATTRIBUTE_VALUE})?\s*)*+"
    value_pattern = r"""(?:\s*=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*))?"""
    return unescape(
        F.get(
            F.regexp_extract_all(
                tag, F.lit(prefix_pattern + name_pattern + value_pattern), 1
            ),
            0,
        )
    )
