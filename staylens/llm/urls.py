"""Spark expressions for parsing and normalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.llm.words import let

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|gclid|fbclid|msclkid)(=|$)"


def _extract_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group_index)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first `://` to `/`, `?` or `#`. Empty without `://`."""
    return ascii_lower(_extract_part(url, 1))


def path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`. Empty without `://`."""
    return _extract_part(url, 2)


def resolve(base_url: Column, reference: Column) -> Column:
    """Resolve an absolute or relative URL reference against `base_url`."""
    origin = F.regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    directory = F.regexp_replace(path(base_url), r"/[^/]*\z", "")
    prefix = (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(""))
        .when(reference.startswith("//"), F.regexp_extract(base_url, r"^[^/?#]*:", 0))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, path(base_url)))
        .when(reference.startswith("#") | (reference == ""), base_url)
        .otherwise(F.concat(origin, directory, F.lit("/")))
    )
    return F.concat(prefix, reference)


def _remove_dot_segments(segments: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)


def normalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, default ports, dot segments, empty segments, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?\z", ""), F.lit("")
    )
    segments = F.filter(F.split(path(url), "/"), lambda segment: ~segment.isin("", "."))
    query_params = F.filter(
        F.split(_extract_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.concat(
        host,
        F.lit("/"),
        F.array_join(let(segments, _remove_dot_segments), "/"),
        F.lit("?"),
        F.array_join(F.sort_array(query_params), "&"),
    )
