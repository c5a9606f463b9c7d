"""Single-pass, linear-time HTML tokenizer that tolerates malformed input."""

import re
from collections.abc import Iterator
from html import unescape

BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    option p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Matches a comment, an element whose content is not page text, any other tag, or a declaration.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?i:(script|style|title|textarea|noscript|template|iframe))(?=[\s/>])[^>]*+
        (?:(?<=/)>|>?((?:[^<]++|<(?!/(?i:\1)[\s>]))*+)[^>]*+>?)
      | (/?[a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits; such references are invalid anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


def tokenize_html(
    html: str,
) -> tuple[str, Iterator[tuple[str | None, str | None, str]]]:
    """Return the page title and an iterator of ``(tag, attributes, following text)`` tokens.

    End tags start with "/". The tag is None at the start of the page and for comments, scripts and
    similar elements, whose content is skipped. Character references in token text are not decoded.
    """
    parts = [None, None, None, None, *_MARKUP.split(html)]
    skipped_elements = zip(parts[0::5], parts[1::5])
    title = next(
        (text for name, text in skipped_elements if name and name.lower() == "title"),
        None,
    )
    return plain(title or ""), zip(parts[2::5], parts[3::5], parts[4::5])


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a tag's attributes, keyed by lowercase name. Duplicate names keep the first value."""
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): decode(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def decode(text: str) -> str:
    """Unescape the HTML character references in ``text``."""
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


def plain(text: str) -> str:
    """Decode and trim ``text``, collapsing each run of whitespace to a single space."""
    text = decode(text)
    # Fast path: the only whitespace character in a printable string is the space.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
