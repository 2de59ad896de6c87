"""Parse, normalise and build the shop's search URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.text import bind_once, replace

# The shop redirects a failed search to its error page or back to the search form.
ERROR_PAGE = "search_error"
SEARCH_FORM = "/search_detail"
# Precedes the query string in a search results URL.
RESULTS_MARKER = "filtering_search?"

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.\-]*+:"


def is_usable_url(url: Column) -> Column:
    """Check that the URL is non-null and points to neither the error page nor the search form."""
    return url.isNotNull() & ~url.contains(ERROR_PAGE) & ~url.contains(SEARCH_FORM)


def percent_decode(text: Column) -> Column:
    """Percent-decode UTF-8, preserving '+' and malformed escapes; invalid bytes become U+FFFD."""
    escaped_percents = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Each byte of an encoded surrogate is invalid on its own, but the JVM counts all three as one.
    split_surrogates = F.regexp_replace(escaped_percents, "(?i)%ED(?=%[AB])", "%FF")
    decoded = F.url_decode(replace(split_surrogates, "+", "%2B"))
    return F.when(text.contains("%"), decoded).otherwise(text)


def form_encode(text: Column) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``_.-~``; spaces become '+'."""
    return replace(replace(F.url_encode(text), "*", "%2A"), "%7E", "~")


def parameters(url: Column) -> Column:
    """Parse the query string into a map from each decoded name to its first non-empty value.

    Values are decoded twice because browsers return double-encoded URLs.
    """

    def decode_param(param: Column) -> Column:
        name = percent_decode(F.substring_index(param, "=", 1))
        value = bind_once(
            percent_decode(F.substr(param, F.instr(param, "=") + 1)), percent_decode
        )
        return F.struct(name.alias("name"), value.alias("value"))

    def deduplicate(pairs: Column) -> Column:
        return F.filter(
            pairs, lambda pair, i: F.array_position(pairs["name"], pair["name"]) > i
        )

    query = replace(F.regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1), "+", " ")
    raw_params = F.regexp_extract_all(query, F.lit("(?<![^&])[^&=]*+=[^&]++"), 0)
    return F.map_from_entries(
        bind_once(F.transform(raw_params, decode_param), deduplicate)
    )


def extract_base_url(url: Column) -> Column:
    """Return the URL before its query, with a lower-case scheme and no ``;session`` suffix."""
    host_and_path = rf"(?:{_SCHEME_PATTERN})?+((?://[^/?#]*+)?+(?:[^/?#]*+/)*+[^;?#]*)"
    return F.concat(
        F.lower(F.regexp_extract(url, _SCHEME_PATTERN, 0)),
        F.regexp_extract(url, host_and_path, 1),
    )


def build_url(base_url: Column, params: Column) -> Column:
    """Build ``base_url?name=value&...`` with names in code point order, omitting null values."""
    pairs = F.transform(
        F.sort_array(F.map_entries(params)),
        lambda pair: F.concat(
            form_encode(pair["key"]), F.lit("="), form_encode(pair["value"])
        ),
    )
    return F.concat(base_url, F.lit("?"), F.array_join(pairs, "&"))


def canonicalize_url(url: Column, params: Column) -> Column:
    """Return the canonical URL, with parameter order and encoding normalised."""
    return build_url(extract_base_url(url), params)


def search_key(url: Column, params: Column) -> Column:
    """Build the key shared by all pages of a search: the canonical URL without its page number."""
    return build_url(
        extract_base_url(url), F.map_filter(params, lambda name, _: name != "page")
    )


def remove_page_param(url: Column) -> Column:
    """Remove the first ``page=`` from the URL, up to and including the next '&'."""
    return F.regexp_replace(url, r"(?s)\A(.*?)page=[^&]*+&?", "$1")


def set_page_param(url: Column, page_no: Column) -> Column:
    """Insert ``page_no`` as the first parameter of a results URL; return null for other URLs."""
    start = F.instr(url, RESULTS_MARKER)
    end = start + len(RESULTS_MARKER)
    paged = F.concat(
        F.left(url, end - 1), F.lit("page="), page_no, F.lit("&"), F.substr(url, end)
    )
    return F.when(start > 0, paged)
