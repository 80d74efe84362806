"""Decoding of bare Avro binary datums with built-in column expressions.

Messages carry one Avro datum with no container header and no schema id.
For a flat record of ``int`` and ``string`` fields the wire format is a
sequence of zigzag varints (an ``int``, or the byte length of a ``string``)
followed, for strings, by that many UTF-8 bytes.  Each field's position
depends on the length of the one before it, so the decoder is a chain of
projections: one per varint, each reading at most five bytes at a position
computed by the previous step.

Everything stays inside the JVM as ordinary Catalyst expressions (``hex``,
``conv``, shifts and masks), so the decode runs under whole-stage codegen and
needs neither the spark-avro package nor a Python UDF.  The chain ends in a
``Generate`` node (``inline(array(struct(...)))``).  It acts as a fence:
filters on decoded columns stay above it instead of being pushed down
through the projections, which would paste the whole decode into every
predicate that mentions a decoded field.  String fields cross the fence as
an offset and a length only; their text is cut out in a projection above
it, which Catalyst drops when a job never reads the field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a payload fails to decode, in the order the checks run.
REASON_NULL = "null"
REASON_VARINT = "varint"
REASON_NEGATIVE_LENGTH = "negative_length"
REASON_SHORT_STRING = "short_string"


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record of ``int`` and ``string`` fields, in wire order."""

    name: str
    fields: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        if not self.fields:
            raise ValueError("a record schema needs at least one field")
        seen = set()
        for field, kind in self.fields:
            if kind not in ("int", "string"):
                raise ValueError(
                    f"field {field!r} has type {kind!r}; only flat records of "
                    "'int' and 'string' fields can be decoded with column expressions"
                )
            if field in seen:
                raise ValueError(f"field {field!r} appears twice")
            seen.add(field)

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def field_type(self, field: str) -> str:
        for name, kind in self.fields:
            if name == field:
                return kind
        raise ValueError(f"record {self.name!r} has no field {field!r}; fields are {self.field_names}")

    @staticmethod
    def from_avsc(avsc: dict) -> "RecordSchema":
        """Build from a parsed ``.avsc`` document of a flat record."""
        if avsc.get("type") != "record":
            raise ValueError("only record schemas are supported")
        fields = []
        for f in avsc["fields"]:
            kind = f["type"]
            if not isinstance(kind, str):
                raise ValueError(f"field {f['name']!r}: unions and nested types are not supported")
            fields.append((f["name"], kind))
        full = ".".join(p for p in (avsc.get("namespace"), avsc["name"]) if p)
        return RecordSchema(full, tuple(fields))


# The message schema the routing jobs use by default: record test.kafkatest
# with fields id (int), random (int) and data (string), in this order.
MESSAGE_SCHEMA = RecordSchema("test.kafkatest", (("id", "int"), ("random", "int"), ("data", "string")))

_TMP = "__dec_"


def _varint_window(value: Column, pos: Column) -> Column:
    """The five bytes at ``pos`` as one 40-bit big-endian number.

    Missing bytes past the end are read as zero; the caller checks the
    varint's length against the payload size.
    """
    return F.conv(F.rpad(F.hex(F.substring(value, pos, 5)), 10, "0"), 16, 10).cast("bigint")


def _varint_parts(window: Column) -> tuple[Column, Column]:
    """Length in bytes (NULL when longer than five) and zigzag-decoded int value."""
    bytes_ = [F.shiftright(window, 32 - 8 * i).bitwiseAND(F.lit(255)) for i in range(5)]
    length = F.when(bytes_[0] < 128, 1)
    for i in range(1, 5):
        length = length.when(bytes_[i] < 128, i + 1)
    raw = F.lit(0).cast("bigint")
    for i, b in enumerate(bytes_):
        part = F.shiftleft(b.bitwiseAND(F.lit(127)), 7 * i)
        raw = raw.bitwiseOR(F.when(length > i, part).otherwise(F.lit(0).cast("bigint")))
    # An Avro int keeps the low 32 bits; higher bits of a fifth byte are dropped.
    unsigned = raw.bitwiseAND(F.lit(0xFFFFFFFF))
    value = F.shiftright(unsigned, 1).bitwiseXOR(-(unsigned.bitwiseAND(F.lit(1)))).cast("int")
    return length, value


def decode_payload(
    df: DataFrame,
    value_col: str = "value",
    schema: RecordSchema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Append the decoded record to every row of ``df``.

    Adds ``ok`` (BOOLEAN, never NULL), one column per schema field, ``trailing``
    (bytes after the datum) and ``reason`` (the first failed check, NULL when
    ``ok``).  For rows that do not decode, the field columns and ``trailing``
    are NULL.  A NULL payload fails with reason ``null``; a varint that runs
    past the end or is longer than five bytes fails with ``varint``; a string
    length below zero with ``negative_length``; too few bytes left for a
    string with ``short_string``.  String bytes are read as UTF-8 with every
    maximal invalid subsequence replaced by U+FFFD.
    """
    base = list(df.columns)
    clash = set(base) & (set(schema.field_names) | {"ok", "trailing", "reason"})
    if clash:
        raise ValueError(f"input already has columns {sorted(clash)}")
    value = F.col(value_col)
    size = f"{_TMP}size"
    pos = f"{_TMP}pos0"
    err = f"{_TMP}err0"
    cur = df.select(
        *[F.col(c) for c in base],
        F.octet_length(value).alias(size),
        F.lit(1).alias(pos),
        F.when(value.isNull(), F.lit(REASON_NULL)).alias(err),
    )
    carried = []  # decoded field columns and string spans so far
    for i, (field, kind) in enumerate(schema.fields):
        win = f"{_TMP}w{i}"
        cur = cur.select(
            *[F.col(c) for c in cur.columns],
            F.when(F.col(err).isNull(), _varint_window(value, F.col(pos))).alias(win),
        )
        length, decoded = _varint_parts(F.col(win))
        vlen, vval = f"{_TMP}l{i}", f"{_TMP}v{i}"
        cur = cur.select(*[F.col(c) for c in cur.columns if c != win], length.alias(vlen), decoded.alias(vval))
        varint_ok = F.col(vlen).isNotNull() & (F.col(pos) + F.col(vlen) - 1 <= F.col(size))
        after = F.col(pos) + F.col(vlen)
        next_pos, next_err = f"{_TMP}pos{i + 1}", f"{_TMP}err{i + 1}"
        if kind == "int":
            new_err = F.when(F.col(err).isNotNull(), F.col(err)).when(~varint_ok, F.lit(REASON_VARINT))
            new_pos = after
            extra = [F.col(vval).alias(f"{_TMP}f{i}")]
        else:
            remaining = F.col(size) - after + 1
            new_err = (
                F.when(F.col(err).isNotNull(), F.col(err))
                .when(~varint_ok, F.lit(REASON_VARINT))
                .when(F.col(vval) < 0, F.lit(REASON_NEGATIVE_LENGTH))
                .when(remaining < F.col(vval), F.lit(REASON_SHORT_STRING))
            )
            # Guarded so that a huge declared length cannot overflow the position.
            new_pos = F.when(remaining >= F.col(vval), after + F.col(vval))
            extra = [after.alias(f"{_TMP}s{i}"), F.col(vval).alias(f"{_TMP}n{i}")]
        keep = [c for c in cur.columns if c not in (pos, err, vlen, vval)]
        cur = cur.select(*[F.col(c) for c in keep], *extra, new_err.alias(next_err), new_pos.alias(next_pos))
        pos, err = next_pos, next_err
        carried.append((field, kind, i))

    ok = F.col(err).isNull()
    outs = [ok.alias("ok")]
    for field, kind, i in carried:
        if kind == "int":
            outs.append(F.when(ok, F.col(f"{_TMP}f{i}")).alias(field))
        else:
            # Only the span crosses the fence; the text is cut out above it.
            outs.append(F.when(ok, F.col(f"{_TMP}s{i}")).alias(f"{_TMP}s{i}"))
            outs.append(F.col(f"{_TMP}n{i}").alias(f"{_TMP}n{i}"))
    outs.append(F.when(ok, F.col(size) - F.col(pos) + 1).alias("trailing"))
    outs.append(F.col(err).alias("reason"))
    # Generate node as an optimization fence (see module docstring).
    fenced = cur.select(*[F.col(c) for c in base], F.inline(F.array(F.struct(*outs))))
    decoded = []
    for field, kind, i in carried:
        if kind == "int":
            decoded.append(F.col(field))
        else:
            raw = F.substring(value, F.col(f"{_TMP}s{i}"), F.col(f"{_TMP}n{i}"))
            decoded.append(F.when(F.col("ok"), F.make_valid_utf8(raw.cast("string"))).alias(field))
    return fenced.select(*[F.col(c) for c in base], "ok", *decoded, "trailing", "reason")


def decodable(df: DataFrame, value_col: str = "value", schema: RecordSchema = MESSAGE_SCHEMA) -> DataFrame:
    """Rows whose payload decodes, with the decoded fields appended."""
    return decode_payload(df, value_col, schema).where(F.col("ok")).drop("ok", "reason")


def field_text(field: str, schema: RecordSchema = MESSAGE_SCHEMA) -> Column:
    """A decoded field as routing text: decimal for ints, the decoded string as is."""
    kind = schema.field_type(field)
    return F.col(field).cast("string") if kind == "int" else F.col(field)
