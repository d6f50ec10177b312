"""CSV texts as records and fields, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that ASCII has for parting records and fields, and one to mark quoted text.
_RECORD, _FIELD, _QUOTED = "\x1e", "\x1f", "\x1d"
#: A quoted field: a quote counts at a field's start only; one that nothing closes goes on to the text's end.
_QUOTE = r'(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+(?:"|\z)'


def _records(text: Column, record: str, field: str) -> Column:
    lines = F.filter(F.split(text, record), lambda line: line != "")
    return F.transform(lines, lambda line: F.split(F.replace(line, F.lit(_QUOTED), F.lit("")), field))


def csv_records(text: Column) -> Column:
    """The records of a CSV text, each an array of its fields; blank lines are none, a null text has none.

    Quoted fields may hold commas, line breaks and doubled quotes. They are taken out
    first; in what is left, every comma and line break (LF, CRLF or CR) parts something.
    Most texts have no quotes and are split as they are.
    """
    text = F.coalesce(text, F.lit(""))
    quoted = F.transform(F.regexp_extract_all(text, F.lit(_QUOTE), F.lit(0)), lambda x: F.concat(
        F.lit(_QUOTED), F.replace(F.regexp_replace(x, r'^"|(?<!^)"\z', ""), F.lit('""'), F.lit('"'))))
    # Zipped, so that the quoted fields are looked for once and not again for each of them.
    rest = F.zip_with(F.split(text, _QUOTE), quoted, lambda x, q: F.concat(
        F.translate(F.regexp_replace(x, "\r\n?|\n", _RECORD), ",", _FIELD), F.coalesce(q, F.lit(""))))
    return F.when(F.contains(text, F.lit('"')), _records(F.array_join(rest, ""), _RECORD, _FIELD)).otherwise(
        _records(text, f"[\r\n{_RECORD}]+", f"[,{_FIELD}]"))
