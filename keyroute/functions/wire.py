"""Column expressions for the framed records carried on the topics.

A framed value is one zero magic byte, a 4-byte big-endian schema id, then the
record body. The record schemas used here hold only required strings; each
string is a zigzag varint of its UTF-8 byte length followed by those bytes, in
field order.

Everything here is a plain Spark ``Column`` expression, so decoding and
encoding run inside whole-stage code generation on the executors: no row is
ever handed to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAX_VARINT_BYTES = 5
MAX_LONG_BYTES = 10
INT_MAX = 2**31 - 1

# Values of ``decode_error``, in the order the checks apply.
NULL_VALUE = "null_value"
SHORT_HEADER = "short_header"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_LENGTH = "bad_length"
TRUNCATED = "truncated"


def utf8_text(raw: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(raw.cast("string"))


def _as_column(value: int | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def schema_id(value: Column, signed: bool = True) -> Column:
    """The schema id of a frame with a full header and a zero magic byte, else null."""
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    if signed:
        raw = F.when(raw >= 2**31, raw - 2**32).otherwise(raw)
    has_header = (F.octet_length(value) >= HEADER_BYTES) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    return F.when(has_header, raw.cast("int" if signed else "bigint"))


def header_error(value: Column, expected_id: int | Column) -> Column:
    """The first header problem of a frame, or null when the header is acceptable."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(F.octet_length(value) < HEADER_BYTES, F.lit(SHORT_HEADER))
        .when(F.substring(value, 1, 1) != F.unhex(F.lit("00")), F.lit(BAD_MAGIC))
        .when(
            ~schema_id(value, signed=False).eqNullSafe(_as_column(expected_id).cast("bigint")),
            F.lit(UNKNOWN_SCHEMA),
        )
    )


def _varint_columns(df: DataFrame, value: str, pos: str, tag: str, is_long: Column | None = None) -> DataFrame:
    """Add ``{tag}_k`` (bytes used, -1 unfinished, -2 too long) and ``{tag}_len`` (decoded length).

    Where ``is_long`` holds, the varint may take ten bytes and is a 64-bit number.
    """
    start = F.least(F.col(pos), F.lit(INT_MAX)).cast("int")
    most = MAX_VARINT_BYTES if is_long is None else MAX_LONG_BYTES
    limit = F.lit(most) if is_long is None else F.when(is_long, F.lit(most)).otherwise(F.lit(MAX_VARINT_BYTES))
    window = F.substring(F.col(value), start, limit)
    digits = F.hex(window)
    avail = F.octet_length(window)
    byte = [F.conv(F.substring(digits, 2 * i + 1, 2), 16, 10).cast("int") for i in range(most)]
    used = None
    for i in range(most):
        cond = (avail >= i + 1) & (byte[i] < 128)
        used = F.when(cond, F.lit(i + 1)) if used is None else used.when(cond, F.lit(i + 1))
    used = used.when(avail >= limit, F.lit(-2)).otherwise(F.lit(-1))
    df = df.withColumn(f"{tag}_k", used)
    k = F.col(f"{tag}_k")
    raw = F.lit(0).cast("bigint")
    for i in range(most):
        part = F.shiftleft(F.coalesce(byte[i], F.lit(0)).cast("bigint").bitwiseAND(F.lit(127)), 7 * i)
        raw = raw.bitwiseOR(F.when(k > i, part).otherwise(F.lit(0).cast("bigint")))
    zigzag = F.shiftrightunsigned(raw, 1).bitwiseXOR(-(raw.bitwiseAND(F.lit(1))))
    return df.withColumn(f"{tag}_len", F.when(k > 0, zigzag))


def decode_frame(
    df: DataFrame,
    value: str,
    expected_id: int | Column,
    fields: Sequence[str],
    error_col: str = "decode_error",
    present: Sequence[Column | None] | None = None,
) -> DataFrame:
    """Decode a framed record of string fields from column ``value``.

    Adds one string column per name in ``fields`` and ``error_col``. A value
    decodes when its header matches ``expected_id`` and every field's length
    varint is complete, non-negative, at most five bytes long and followed by
    that many bytes; later bytes are ignored. Otherwise every field is null and
    ``error_col`` names the first problem: ``null_value``, ``short_header``,
    ``bad_magic``, ``unknown_schema``, ``bad_length`` (negative length, or a
    varint over five bytes) or ``truncated`` (no or unfinished varint, or fewer
    bytes than the length says).

    ``present`` optionally gives, per field, a condition for the field to be
    part of the frame; where it doesn't hold the field is neither read nor
    checked and stays null. This lets one pass decode topics whose schemas
    differ only in trailing fields.
    """
    present = list(present) if present is not None else [None] * len(fields)
    tmp = "__frame"
    df = df.withColumn(f"{tmp}_size", F.octet_length(F.col(value)))
    df = df.withColumn(f"{tmp}_err0", header_error(F.col(value), expected_id))
    df = df.withColumn(f"{tmp}_pos0", F.lit(HEADER_BYTES + 1).cast("bigint"))
    errors = [F.col(f"{tmp}_err0")]
    for j, _name in enumerate(fields):
        pos = f"{tmp}_pos{j}"
        tag = f"{tmp}_v{j}"
        df = _varint_columns(df, value, pos, tag)
        k, length = F.col(f"{tag}_k"), F.col(f"{tag}_len")
        start = F.col(pos) + k
        left = F.col(f"{tmp}_size") - start + 1
        field_error = (
            F.when(k == -2, F.lit(BAD_LENGTH))
            .when(k == -1, F.lit(TRUNCATED))
            .when(length < 0, F.lit(BAD_LENGTH))
            .when(left < length, F.lit(TRUNCATED))
        )
        if present[j] is not None:
            field_error = F.when(present[j], field_error)
        df = df.withColumn(f"{tmp}_err{j + 1}", field_error)
        errors.append(F.col(f"{tmp}_err{j + 1}"))
        safe_start = F.least(F.greatest(start, F.lit(1)), F.lit(INT_MAX)).cast("int")
        safe_len = F.least(F.greatest(length, F.lit(0)), F.lit(INT_MAX)).cast("int")
        df = df.withColumn(f"{tmp}_s{j}", F.substring(F.col(value), safe_start, safe_len))
        df = df.withColumn(f"{tmp}_pos{j + 1}", start + F.greatest(length, F.lit(0)))
    df = df.withColumn(error_col, F.coalesce(*errors))
    ok = F.col(error_col).isNull()
    for j, name in enumerate(fields):
        keep = ok if present[j] is None else ok & present[j]
        df = df.withColumn(name, F.when(keep, utf8_text(F.col(f"{tmp}_s{j}"))))
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])


def _one_of(value: Column, ids: Sequence[int]) -> Column:
    return value.isin(list(ids)) if ids else F.lit(False)


def decode_registered_frame(
    df: DataFrame, value: str, layouts: Mapping[int, Sequence[tuple[str, str]]], *fields: str, error_col: str = "decode_error"
) -> DataFrame:
    """Decode ``fields`` of frames written under any of several schemas.

    ``layouts`` gives the fields of each accepted schema id in order, as
    (name, kind); the kinds are ``string``, ``long`` and ``optional`` (a null
    or a string, behind a varint that is 0 or 1). Every field is checked, and
    the first unreadable one sets ``error_col`` as in :func:`decode_frame`;
    only ``fields`` are returned. One is null where its schema lacks it, and
    a number if it is a ``long`` in the schemas that have it.
    """
    # An optional field takes two steps: which branch it took, then its text.
    steps = {
        number: [step for name, kind in layout for step in ([(None, "branch"), (name, "branch text")] if kind == "optional" else [(name, kind)])]
        for number, layout in layouts.items()
    }
    tmp = "__frame"
    df = df.withColumn(f"{tmp}_id", schema_id(F.col(value), signed=False))
    own = F.col(f"{tmp}_id")
    accepted = F.when(_one_of(own, list(layouts)), own)
    df = df.withColumn(f"{tmp}_err", header_error(F.col(value), accepted)).withColumn(f"{tmp}_pos0", F.lit(HEADER_BYTES + 1).cast("bigint"))
    numbers = {name for layout in layouts.values() for name, kind in layout if kind == "long"}
    for i, field in enumerate(fields):
        df = df.withColumn(f"{tmp}_field{i}", F.lit(None).cast("bigint" if field in numbers else "binary"))
    for j in range(max(map(len, steps.values()), default=0)):
        def here(kind: str) -> Column:
            return _one_of(own, [number for number, step in steps.items() if len(step) > j and step[j][1] == kind])

        has_long = any(len(step) > j and step[j][1] == "long" for step in steps.values())
        pos, tag = F.col(f"{tmp}_pos{j}"), f"{tmp}_v{j}"
        df = _varint_columns(df, value, f"{tmp}_pos{j}", tag, here("long") if has_long else None)
        k, length = F.col(f"{tag}_k"), F.col(f"{tag}_len")
        is_text = here("string") | (here("branch text") & (F.col(f"{tmp}_v{j - 1}_len") == 1) if j else F.lit(False))
        df = df.withColumn(f"{tag}_text", F.coalesce(is_text, F.lit(False)))
        is_text = F.col(f"{tag}_text")
        is_read = is_text | here("long") | here("branch")
        start = pos + k
        error = (
            F.when(k == -2, F.lit(BAD_LENGTH))
            .when(k == -1, F.lit(TRUNCATED))
            .when(is_text & (length < 0), F.lit(BAD_LENGTH))
            .when(is_text & (F.octet_length(F.col(value)) - start + 1 < length), F.lit(TRUNCATED))
            .when(here("branch") & ~length.isin(0, 1), F.lit(BAD_LENGTH))
        )
        df = df.withColumn(f"{tmp}_err", F.coalesce(f"{tmp}_err", F.when(is_read, error)))
        size = F.when(is_text, F.greatest(length, F.lit(0))).otherwise(F.lit(0))
        df = df.withColumn(f"{tmp}_pos{j + 1}", F.when(is_read, start + size).otherwise(pos))
        text = F.substring(F.col(value), F.least(start, F.lit(INT_MAX)).cast("int"), F.least(size, F.lit(INT_MAX)).cast("int"))
        for i, field in enumerate(fields):
            having = [number for number, step in steps.items() if len(step) > j and step[j][0] == field]
            if having:
                found, is_kind = (length, here("long")) if field in numbers else (text, is_text)
                taken = _one_of(own, having) & is_kind & F.col(f"{tmp}_err").isNull()
                df = df.withColumn(f"{tmp}_field{i}", F.when(taken, found).otherwise(F.col(f"{tmp}_field{i}")))
    df = df.withColumn(error_col, F.col(f"{tmp}_err"))
    for i, field in enumerate(fields):
        found = F.col(f"{tmp}_field{i}")
        df = df.withColumn(field, F.when(F.col(error_col).isNull(), found if field in numbers else utf8_text(found)))
    return df.drop(*[c for c in df.columns if c.startswith(tmp)])


def zigzag_varint(length: Column) -> Column:
    """Bytes of the zigzag varint of a non-negative length (under 2**31)."""
    z = length.cast("bigint") * 2
    pieces = []
    for i in range(MAX_VARINT_BYTES):
        low = F.shiftright(z, 7 * i).bitwiseAND(F.lit(127))
        more = F.shiftright(z, 7 * (i + 1)) > 0
        octet = F.when(more, low.bitwiseOR(F.lit(128))).otherwise(low)
        digits = F.lpad(F.hex(octet), 2, "0")
        pieces.append(digits if i == 0 else F.when(F.shiftright(z, 7 * i) > 0, digits).otherwise(F.lit("")))
    return F.unhex(F.concat(*pieces))


def encode_string(text: Column) -> Column:
    """One string field of a record body: length varint, then UTF-8 bytes."""
    return F.concat(zigzag_varint(F.octet_length(text)), text.cast("binary"))


def frame_header(schema_id_value: int) -> Column:
    """Magic byte and big-endian schema id as a binary literal."""
    return F.unhex(F.lit(f"00{schema_id_value & 0xFFFFFFFF:08X}"))


def encode_frame(schema_id_value: int, *fields: Column) -> Column:
    """A framed record of string fields; null when any field is null."""
    return F.concat(frame_header(schema_id_value), *[encode_string(f) for f in fields])
