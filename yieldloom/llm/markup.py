"""Column expressions for parsing HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and boilerplate elements. An unclosed one matches to the end of the input, which keeps matching linear.
_HIDDEN_CONTENT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|noscript|template|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
_TAG_PATTERN = r"<[/!?]?[A-Za-z][^<>]*+>"
_ROOT_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})\b"""
_META_LANGUAGE_PATTERN = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})\b"""
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# The top-level domain, including any generic second-level label before a country code, as in co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gob|gov|net|org)\.(?=[a-z]{2}$))?[^.\d][^.]*$"


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, scripts and navigation from HTML. Character references are not decoded."""
    return F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, " "), _TAG_PATTERN, " "
    )


def extract_declared_language(html: Column | str) -> Column:
    """Return the language code from the root element, falling back to a meta tag, or null if neither declares one."""
    codes = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in (_ROOT_LANGUAGE_PATTERN, _META_LANGUAGE_PATTERN)
    )
    return F.lower(F.coalesce(*codes))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if there is none."""
    return F.coalesce(
        F.rtrim(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(".")), F.lit("")
    )


def extract_suffix(host: Column | str) -> Column:
    """Return the domain suffix, such as `de` or `co.uk`, or an empty string if there is none."""
    return F.regexp_extract(host, rf"\.({_SUFFIX_PATTERN})", 1)


def extract_domain(host: Column | str) -> Column:
    """Return the registered domain (the suffix and its preceding label), or the full host if it has no suffix."""
    return F.coalesce(
        F.nullif(
            F.regexp_extract(host, rf"(?:^|\.)([^.]*\.{_SUFFIX_PATTERN})", 1), F.lit("")
        ),
        host,
    )
