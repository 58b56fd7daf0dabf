"""Column expressions for text: title normalisation, HTML to plain text, casing.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the separators
# U+001C-U+001F and the Unicode space characters.
PY_WHITESPACE = (
    "\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
)
_STRIP_RE = f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$"

# Named character references: the HTML5 table shipped with Python's standard
# library (2,231 names; the 106 legacy names also match without ``;``).
NAMED_ENTITIES = html.entities.html5
_LEGACY_MAX = max(len(k) for k in NAMED_ENTITIES if not k.endswith(";"))

# Numeric references to C1 controls stand for the Windows-1252 characters
# (bytes the code page leaves undefined keep their own code point).
def _windows_1252(code: int) -> str:
    try:
        return bytes([code]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(code)


C1_REPLACEMENTS = {code: _windows_1252(code) for code in range(0x80, 0xA0)}

# The inside of a tag: a quoted value may hold ">".
_ATTRIBUTES = "(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"

# Markup that separates text nodes: comments, whole script/style/template
# elements (their text is not page text; one left open runs to the end), other tags, declarations and
# processing instructions.
_MARKUP_RE = (
    "(?is)<!--.*?-->"
    f"|<script\\b{_ATTRIBUTES}>.*?(?:</script\\s*>|\\z)"
    f"|<style\\b{_ATTRIBUTES}>.*?(?:</style\\s*>|\\z)"
    f"|<template\\b{_ATTRIBUTES}>.*?(?:</template\\s*>|\\z)"
    f"|</?[a-z]{_ATTRIBUTES}>"
    "|<(?:/?[a-z][^>]*|![^>]*|\\?[^>]*)>"
)

# One token per character reference or per run of plain text.
_NAME_CHARS = "[^\\t\\n\\f <&#;]"
_TOKEN_RE = f"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|{_NAME_CHARS}{{1,32}};?)|[^&]+|&"


def py_strip(col: Column) -> Column:
    """Strip white space at both ends the way Python's ``str.strip()`` does."""
    return F.regexp_replace(col, _STRIP_RE, "")


def normalize_title(col: Column) -> Column:
    """Lower-case, turn each run outside ``a-z0-9+#`` into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col), "[^a-z0-9+#]+", " "))


def capitalize_first(col: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 2147483647)))


def _sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t")
    return "'" + escaped.replace("\r", "\\r") + "'"


def _sql_map(pairs: dict) -> Column:
    """A constant map built in one expression (folded once per query)."""
    body = ", ".join(f"{k if isinstance(k, int) else _sql_string(k)}, {_sql_string(v)}" for k, v in pairs.items())
    return F.expr(f"map({body})")


def _codepoint_char(code: Column) -> Column:
    """The character a numeric reference stands for.

    U+FFFD for 0, surrogates and numbers past U+10FFFF (or too long to
    read); Windows-1252 characters for 0x80-0x9F; carriage return for 0x0D;
    nothing for other control characters and non-characters.
    """
    c = F.coalesce(code, F.lit(-1))
    utf32 = F.decode(F.unhex(F.lpad(F.hex(c), 8, "0")), "UTF-32")
    non_character = (
        c.between(0x1, 0x8) | (c == 0xB) | c.between(0xE, 0x1F) | (c == 0x7F) | c.between(0xFDD0, 0xFDEF)
        | (F.pmod(c, F.lit(0x10000)) >= 0xFFFE)
    )
    return (
        F.when((c <= 0) | (c > 0x10FFFF) | c.between(0xD800, 0xDFFF), F.lit("\ufffd"))
        .when(c == 0xD, F.lit("\r"))
        .when(c.between(0x80, 0x9F), _sql_map(C1_REPLACEMENTS)[c])
        .when(non_character, F.lit(""))
        .otherwise(utf32)
    )


def decode_entities(col: Column) -> Column:
    """Decode character references once, left to right, as ``html.unescape`` does.

    ``&amp;lt;`` becomes ``&lt;`` (not ``<``). A name is looked up with its
    ``;``; failing that, the longest legacy name at its start is decoded and
    the rest kept (``&notit;`` is ``¬it;``); an unknown reference stays as
    written.
    """
    names = _sql_map(NAMED_ENTITIES)
    tokens = F.regexp_extract_all(col, F.lit(_TOKEN_RE), 0)

    def one(tok: Column) -> Column:
        ref = F.substring(tok, 2, 64)
        # Leading zeros say nothing; more than eight digits are past every character.
        digits = F.regexp_extract(tok, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
        readable = F.when(F.length(digits) <= 8, F.when(digits == "", "0").otherwise(digits))
        is_hex = tok.rlike("^&#[xX][0-9a-fA-F]+;?$")
        is_dec = tok.rlike("^&#[0-9]+;?$")
        is_named = tok.rlike(f"^&{_NAME_CHARS}{{1,32}};?$")
        hex_code = F.conv(readable, 16, 10).try_cast("long")
        dec_code = readable.try_cast("long")
        # The whole reference, then its first 6..2 characters (legacy names),
        # looked up through one occurrence of the name table.
        lengths = F.array(F.length(ref), *[F.lit(n) for n in range(_LEGACY_MAX, 1, -1)])

        def lookup(n: Column, i: Column) -> Column:
            usable = (i == 0) | (F.length(ref) > n)
            return F.when(usable, F.concat(names[F.substring(ref, 1, n)], F.substring(ref, n + 1, 64)))

        found = F.get(F.filter(F.transform(lengths, lookup), lambda v: v.isNotNull()), 0)
        return (
            F.when(is_hex, _codepoint_char(hex_code))
            .when(is_dec, _codepoint_char(dec_code))
            .when(is_named, F.coalesce(found, tok))
            .otherwise(tok)
        )

    decoded = F.array_join(F.transform(tokens, one), "")
    return F.when(col.contains("&"), decoded).otherwise(col)


def html_to_text(col: Column) -> Column:
    """HTML to plain text.

    Comments and the content of script, style and template elements are
    skipped; every other text node has its character references decoded once,
    is stripped at both ends and, when non-empty, joined to the others with a
    single space. White space inside a node is kept. Escaped markup such as
    ``&lt;p&gt;`` comes out as the literal text ``<p>``. Null gives null.
    """
    parts = F.split(col, _MARKUP_RE)
    texts = F.transform(parts, lambda p: py_strip(decode_entities(p)))
    return F.array_join(F.filter(texts, lambda t: F.length(t) > 0), " ")


def iso_utc(ts: Column) -> Column:
    """Render an instant as ISO-8601 in UTC with a ``+00:00`` offset.

    Fractional seconds appear (as six digits) only when they are non-zero,
    matching Python's ``datetime.isoformat()``. Requires a UTC session.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))
