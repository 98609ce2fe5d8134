"""Text column functions. All are built-in Spark expressions, so they run
inside whole-stage generated code with no Python round trip."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII whitespace, the
# information separators U+001C-U+001F, NEL, no-break space and the Unicode
# space separators. Written as a Java regex character class.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# The same characters as a plain set, for btrim (no regex on the hot path).
PY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                 + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Strip outer Unicode whitespace, like ``str.strip()``; inner text stays."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def collapse_space(c: Column | str) -> Column:
    """Strip outer whitespace and turn inner whitespace runs into one space."""
    return F.regexp_replace(ustrip(c), f"{UNICODE_SPACE}+", " ")


def latin1(c: Column | str) -> Column:
    """Decode bytes as ISO-8859-1: every byte becomes the code point of equal value."""
    return F.decode(_col(c), "ISO-8859-1")


def transcode(c: Column | str, encoding: str = "ISO-8859-1") -> Column:
    """Bytes in ``encoding`` as text (Spark's ``decode``; ISO-8859-1 by default)."""
    return F.decode(_col(c), encoding)


def drop_one_cr(c: Column | str) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def basename(c: Column | str) -> Column:
    """Text after the last ``/``; a query string stays in."""
    return F.substring_index(_col(c), "/", -1)


def file_name(c: Column | str) -> Column:
    """A name for the file of a key: URL-encoded, so different keys get
    different names; the tail of a very long one is replaced by its hash."""
    encoded = F.url_encode(_col(c))
    return F.when(F.length(encoded) <= 180, encoded).otherwise(
        F.concat(F.left(encoded, F.lit(140)), F.lit("-"), F.left(F.sha2(_col(c), 256), F.lit(32))))


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """``href`` when it starts with ``http``, else ``base`` followed by ``href``.

    Plain concatenation on purpose: listing links are relative to the page.
    """
    h = _col(href)
    return F.when(h.startswith("http"), h).otherwise(F.concat(_col(base), h))


def ends_with_any_ci(c: Column | str, suffixes: tuple[str, ...]) -> Column:
    """True when the lower-cased value ends with any of the suffixes."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | low.endswith(s.lower())
    return cond


def contains_any(c: Column | str, terms: tuple[str, ...] | list[str]) -> Column:
    """True when the value contains any term, in exact case."""
    cond = F.lit(False)
    for t in terms:
        cond = cond | _col(c).contains(t)
    return cond


def normalize_amount_fields(line: Column | str, sep: str = ";", last_n: int = 2) -> Column:
    """On lines of at least three fields, drop quotes and turn decimal commas
    into points in the last ``last_n`` fields. The split ignores quoting,
    which is harmless before the amount fields."""
    parts = F.split(_col(line), sep, -1)
    n = F.size(parts)
    fixed = F.transform(
        parts, lambda x, i: F.when(i >= n - last_n, F.translate(x, ',"', ".")).otherwise(x)
    )
    return F.when(n >= 3, F.array_join(fixed, sep)).otherwise(_col(line))


def csv_field(c: Column | str, sep: str = ";") -> Column:
    """Render one CSV field: quoted only when it holds the separator, a quote,
    CR or LF, inner quotes doubled; null becomes an empty field."""
    v = _col(c)
    needs = v.contains(sep) | v.contains('"') | v.contains("\r") | v.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs, quoted).otherwise(v)


def csv_record(cells: Column | str, sep: str = ";") -> Column:
    """Join an array of cells into one CSV record with :func:`csv_field` rules."""
    esc = F.transform(_col(cells), lambda x: csv_field(x, sep))
    return F.array_join(esc, sep)


# Splits one CSV record into raw fields: a quoted field (inner quotes doubled)
# that runs to the next separator, or any run of non-separator characters.
# Written as an unrolled loop with possessive quantifiers, so the regex
# engine does not recurse once per character on long fields.
# Every match consumes its leading separator (the record is prefixed with
# one), so an empty first field cannot make the matcher skip a separator.
_CSV_TOKEN = ';("[^"]*+(?:""[^"]*+)*+"(?=;|$)|[^;]*+)'
_QUOTED = '^"[^"]*+(?:""[^"]*+)*+"$'


def split_csv_record(line: Column | str) -> Column:
    """Array of raw field texts of a ``;`` record, honouring double quotes."""
    return F.regexp_extract_all(F.concat(F.lit(";"), _col(line)), F.lit(_CSV_TOKEN), 1)


def unquote_field(raw: Column) -> Column:
    """CSV value of a raw field: quoted text is unquoted with ``""`` as an
    inner quote; an unquoted empty field is null; anything else is literal."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (F.when(raw.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def parse_csv_fields(line: Column | str) -> Column:
    """Array of CSV values of a ``;`` record (see :func:`unquote_field`)."""
    return F.transform(split_csv_record(line), unquote_field)
