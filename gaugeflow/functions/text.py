"""Text of landed documents: HTML table cells, decimal-comma numbers, JSON.

There is no HTML parser on the executors; flat tables are cut with regular
expressions over the document text, one row per document, without a shuffle.
A table that opens another before it closes is reported as nested.
"""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.clock import col_of

# A character reference: a decimal or hexadecimal code point, or a name.
REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);?"
# Pages that give codes 128 to 159 mean the characters of Windows-1252.
CONTROLS = "".join(map(chr, range(128, 160)))
WINDOWS = "".join(unescape(f"&#{i};") for i in range(128, 160))

# A measured value: digits with an optional minus and decimal comma.
STRICT_NUMBER = r"^-?[0-9]+(,[0-9]+)?$"
# A cell runs to its closing tag, or to where a parser would close it implicitly.
TD_CELL = r"(?is)<td\b[^>]*>(.*?)(?=</td>|<td\b|<tr\b|</tr>|</tbody>|$)"


def _character(number: Column) -> Column:
    """The character of a code point, or the replacement character where there is none."""
    real = number.between(1, 0xD7FF) | number.between(0xE000, 0x10FFFF)
    text = F.decode(F.unhex(F.lpad(F.hex(F.when(real, number).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    return F.translate(text, CONTROLS, WINDOWS)


def decode_references(c) -> Column:
    """Text with every named and numeric character reference replaced by its character; unknown names stay."""
    s = col_of(c)
    names = F.map_from_arrays(F.split(F.lit(" ".join(html5)), " "), F.split(F.lit("\x1f".join(html5.values())), "\x1f"))

    def character(ref: Column) -> Column:
        code = F.regexp_extract(ref, "([0-9a-fA-F]+);?$", 1)
        return (
            F.when(ref.rlike("^&#[xX]"), _character(F.conv(code, 16, 10).cast("long")))
            .when(ref.startswith("&#"), _character(code.cast("long")))
            .otherwise(F.coalesce(F.try_element_at(names, F.substring(ref, 2, 100)), ref))
        )

    between = F.split(s, REFERENCE, -1)
    found = F.regexp_extract_all(s, F.lit(REFERENCE), F.lit(0))
    joined = F.zip_with(between, found, lambda text, ref: F.concat(text, F.when(ref.isNull(), "").otherwise(character(ref))))
    return F.when(s.contains("&"), F.array_join(joined, "")).otherwise(s)


def clean_cell(c) -> Column:
    """Cell markup to text: tags removed, entities decoded, white space
    (no-break spaces included) collapsed and trimmed."""
    s = F.replace(F.regexp_replace(col_of(c), r"<[^>]*>", ""), F.lit("&nbsp;"), F.lit(" "))
    return F.trim(F.regexp_replace(decode_references(s), r"(?U)\s+", " "))


def html_tables(body) -> Column:
    """``array<struct<table_no int, flat boolean, rows array<array<string>>>>``.

    Tables are numbered in document order from 0. A table is flat when it
    closes before another table opens (a truncated last table counts as
    flat); rows are the cleaned ``td`` texts of each ``tr``.
    """
    segs = F.split(col_of(body), r"(?i)<table\b", -1)
    tabs = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    n = F.size(tabs)

    def one(t, i):
        closed = t.rlike(r"(?i)</table>")
        content = F.when(closed, F.regexp_extract(t, r"(?is)^(.*?)</table>", 1)).otherwise(t)
        trs = F.split(content, r"(?i)<tr\b", -1)
        rows = F.transform(F.slice(trs, 2, F.greatest(F.size(trs) - 1, F.lit(0))),
                           lambda r: F.transform(F.regexp_extract_all(r, F.lit(TD_CELL), 1), clean_cell))
        return F.struct(i.alias("table_no"), (closed | (i == n - 1)).alias("flat"), rows.alias("rows"))

    return F.transform(tabs, one)


def decimal_comma(c) -> Column:
    """A strict decimal-comma number to double, NULL if it does not match."""
    c = col_of(c)
    return F.when(c.rlike(STRICT_NUMBER), F.replace(c, F.lit(","), F.lit(".")).cast("double"))
