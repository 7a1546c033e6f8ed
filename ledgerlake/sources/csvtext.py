"""Splitting CSV text into records and fields, keeping whether a field was quoted.

Only the field splitter lives here; the files themselves are spread over
Spark tasks by ``ledgerlake.sources.landing``. Quoting matters because only
an unquoted empty field or null token means NULL.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib

# Unquoted field texts read as NULL (empty text is NULL as well).
NULL_TOKENS = frozenset(
    [
        "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
        "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
    ]
)

# One field: a quoted field (doubled quotes inside, followed by a separator
# or the end), else an unquoted run up to the next comma or line break.
_FIELD = re.compile(r'"((?:[^"]|"")*)"(?=,|\r?\n|\Z)|((?:[^,\r\n]|\r(?!\n))*)')


class UnreadableFile(ValueError):
    """A landing file that cannot be read as CSV."""


def split_records(text: str, most: int | None = None) -> list[list[tuple[str, bool]]]:
    """Records of ``text`` (the first ``most``, if given) as lists of (field text, was quoted).

    Line ends are LF or CR LF; a CR alone is text, and a quoted line break stays inside its
    field. Blank lines are skipped; a final line break ends the last record.
    """
    records: list[list[tuple[str, bool]]] = []
    row: list[tuple[str, bool]] = []
    pos, n = 0, len(text)
    if n == 0:
        return records
    while True:
        m = _FIELD.match(text, pos)
        if m.group(1) is not None:
            row.append((m.group(1).replace('""', '"'), True))
        else:
            row.append((m.group(2), False))
        pos = m.end()
        if pos >= n:
            break
        if text[pos] == ",":
            pos += 1
            if pos >= n:
                row.append(("", False))
                break
            continue
        pos += 2 if text.startswith("\r\n", pos) else 1
        if row != [("", False)]:
            records.append(row)
        row = []
        if pos >= n or len(records) == most:
            return records
    if row != [("", False)]:
        records.append(row)
    return records


def field_value(text: str, quoted: bool) -> str | None:
    """NULL for an unquoted empty field or null token; text otherwise."""
    if not quoted and (text == "" or text in NULL_TOKENS):
        return None
    return text


def csv_bytes_of(content: bytes, is_zip: bool) -> bytes:
    """The CSV bytes of a landing file; a ZIP must hold exactly one member."""
    if not content:
        raise UnreadableFile("zero-byte file")
    if not is_zip:
        return content
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = archive.infolist()
            if len(members) != 1 or members[0].is_dir():
                raise UnreadableFile(f"zip holds {len(members)} members, expected exactly one")
            return archive.read(members[0])
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as exc:
        raise UnreadableFile(f"not a valid zip: {exc}") from exc


def parse_file(content: bytes, is_zip: bool, header_only: bool = False) -> tuple[list[str], list[list[str | None]]]:
    """Header and data records, padded or cut to the header's width."""
    raw = csv_bytes_of(content, is_zip)
    try:
        text = raw.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise UnreadableFile(f"not UTF-8: {exc}") from exc
    records = split_records(text, 1 if header_only else None)
    if not records:
        raise UnreadableFile("no header")
    header = [name for name, _ in records[0]]
    width = len(header)
    rows = []
    for record in records[1:]:
        values = [field_value(t, q) for t, q in record[:width]]
        values += [None] * (width - len(values))
        rows.append(values)
    return header, rows
