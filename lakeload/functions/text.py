"""Column expressions for the landed text format.

Every function here returns a ``Column`` built from Spark's own functions,
so each format step runs inside whole-stage code generation with no Python
in the data path.

Writing a row (in this order): render each value as text; delete record
delimiters from strings; in escaped mode put the escape character before
each delimiter and escape character; write NULL as its token; join fields.

Reading a line (in this order): split at delimiters not preceded by an
escaping backslash; turn a raw field equal to its column's NULL token into NULL;
remove escaping backslashes; cast leniently to the lake type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.spec import TextFormat, null_token

# Characters the import tool deletes from text so a row stays on one line:
# line feed, carriage return and the SOH control character.
RECORD_DELIMITERS = "\n\r\x01"

# An optional sign followed by ASCII digits: the accepted integer text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# An optional sign and digits with an optional fraction: the accepted
# decimal text (no exponent, no blanks).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- rendering


def datetime_text(c) -> Column:
    """A zone-less date-time as ``yyyy-MM-dd HH:mm:ss``, fraction cut off.

    Casting a ``TIMESTAMP_NTZ`` to text never applies the session time
    zone, unlike ``date_format``, so daylight-saving gaps cannot shift it.
    A zoned timestamp is first taken as its wall-clock time in the session.
    """
    c = _col(c)
    return F.substring(c.cast(T.TimestampNTZType()).cast(T.StringType()), 1, 19)


def date_text(c) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return _col(c).cast(T.DateType()).cast(T.StringType())


def drop_record_delimiters(c) -> Column:
    """Delete line feeds, carriage returns and SOH characters; NULL stays."""
    return F.translate(_col(c), RECORD_DELIMITERS, "")


def escape_value(c, fmt: TextFormat) -> Column:
    """Put the escape character before each delimiter and escape character."""
    chars = re.escape(fmt.escape) + re.escape(fmt.delimiter)
    replacement = fmt.escape.replace("\\", "\\\\").replace("$", "\\$") + "$1"
    return F.regexp_replace(_col(c), f"([{chars}])", replacement)


def value_text(c, dtype: T.DataType) -> Column:
    """Render one value as the text the writer lands, NULL kept as NULL.

    Integers in decimal digits; decimals keep their scale (``2.00``);
    dates ``yyyy-MM-dd``; date-times ``yyyy-MM-dd HH:mm:ss``; strings as
    they are.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return date_text(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return datetime_text(c)
    return c.cast(T.StringType())


def field_text(c, dtype: T.DataType, fmt: TextFormat) -> Column:
    """A value as one landed field: rendered, cleaned, escaped, NULL as token."""
    text = value_text(c, dtype)
    if isinstance(dtype, T.StringType):
        text = drop_record_delimiters(text)
        if fmt.mode == "escaped":
            text = escape_value(text, fmt)
        return F.coalesce(text, F.lit(fmt.null_string))
    return F.coalesce(text, F.lit(fmt.null_non_string))


def render_line(schema: T.StructType, fmt: TextFormat) -> Column:
    """One landed line for a row of ``schema``: its fields joined in order.

    NULL tokens are applied before joining, because ``concat_ws`` skips
    NULLs and would otherwise drop the field.
    """
    return F.concat_ws(
        fmt.delimiter, *[field_text(f.name, f.dataType, fmt) for f in schema.fields]
    )


# ------------------------------------------------------------------ reading


def _split_pattern(fmt: TextFormat) -> str:
    d = re.escape(fmt.delimiter)
    e = re.escape(fmt.escape)
    # Each match is a delimiter followed by one field: runs of ordinary
    # characters or an escape with the character it protects (a final lone
    # escape is kept).  Possessive quantifiers keep long fields linear.
    return f"(?s){d}((?:[^{d}{e}]++|{e}.?)*+)"


def split_fields(line, fmt: TextFormat = TextFormat()) -> Column:
    """Raw fields of a line, split at delimiters that are not escaped.

    A blank line gives one empty field; n unescaped delimiters give n + 1
    fields.  Fields keep their escapes; see ``decode_field``.
    """
    line = _col(line)
    return F.regexp_extract_all(
        F.concat(F.lit(fmt.delimiter), line), F.lit(_split_pattern(fmt)), 1
    )


def field_at(fields, i: int) -> Column:
    """Field ``i`` (0-based) of a field array, NULL when the line is short."""
    return F.get(_col(fields), i)


def decode_null(raw, fmt: TextFormat = TextFormat()) -> Column:
    """NULL when the raw field is exactly a NULL token of either kind of column.

    For fields whose column isn't known; ``decoded_fields`` heeds the kind.
    """
    raw = _col(raw)
    return F.when(raw.isin(*fmt.null_tokens), F.lit(None).cast("string")).otherwise(raw)


def unescape(c, fmt: TextFormat = TextFormat()) -> Column:
    """Remove each escape character and keep the character it protects.

    Fields without the escape character, nearly all of them, skip the
    regular expression.
    """
    c = _col(c)
    e = re.escape(fmt.escape)
    return F.when(F.instr(c, fmt.escape) > 0, F.regexp_replace(c, f"(?s){e}(.)", "$1")).otherwise(c)


def decode_field(raw, fmt: TextFormat = TextFormat()) -> Column:
    """A raw field as text: the NULL token becomes NULL, escapes removed."""
    return unescape(decode_null(raw, fmt), fmt)


def parse_integer(c, dtype: T.DataType = T.LongType()) -> Column:
    """Text as an integer: an optional sign and digits that fit, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def parse_decimal(c, dtype: T.DecimalType = T.DecimalType(10, 2)) -> Column:
    """Text as a decimal rounded half up to the scale, NULL if it does not fit."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def lenient_value(text, dtype: T.DataType) -> Column:
    """Cast decoded text to a lake type; unparsable values become NULL."""
    if isinstance(dtype, T.StringType):
        return _col(text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return parse_integer(text, dtype)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(text, dtype)
    return _col(text).try_cast(dtype)


def parses_as(raw, dtype: T.DataType, fmt: TextFormat = TextFormat()) -> Column:
    """True when a raw field is its column's NULL token or parses as ``dtype``."""
    raw = _col(raw)
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return (raw == fmt.null_non_string) | lenient_value(raw, dtype).isNotNull()


def decoded_fields(fields, schema: T.StructType, fmt: TextFormat = TextFormat()) -> list[Column]:
    """Field ``i`` of a field array decoded as text, named after column ``i``."""
    return [
        unescape(F.nullif(field_at(fields, i), F.lit(null_token(f, fmt))), fmt).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def typed_from_text(schema: T.StructType) -> list[Column]:
    """Cast decoded text columns (named as ``schema``) leniently to their types."""
    return [lenient_value(f.name, f.dataType).alias(f.name) for f in schema.fields]


def typed_fields(fields, schema: T.StructType, fmt: TextFormat = TextFormat()) -> list[Column]:
    """Bind a field array to ``schema`` by position, casting leniently.

    Missing fields are NULL, extra fields are ignored, and a bad value
    becomes NULL without failing or dropping the line.
    """
    return [
        lenient_value(text, f.dataType).alias(f.name)
        for text, f in zip(decoded_fields(fields, schema, fmt), schema.fields)
    ]
