"""Checks and typed extraction for landed JSON documents.

A daily document is valid when its text is one JSON object whose key
``observations`` holds a non-empty array of objects.  The check runs on
Spark's variant parser, which tells a missing key from a JSON null and an
array from any other value; the typed readings come from ``from_json``
with a declared schema, which keeps whole-number columns strict (a
fractional token in an integer field reads as NULL).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.schemas import HISTORY_READING_FIELDS, READING_FIELDS, ROLLUP_READING_FIELDS

MALFORMED = "malformed_json"
MISSING = "missing_observations"
NOT_A_LIST = "not_a_list"
EMPTY = "empty_list"
NON_OBJECT = "non_object_element"
NO_ARRAY = "no_observations_array"


def is_object(value: Column) -> Column:
    """A variant holds a JSON object: only objects cast to a struct (the
    probe field is absent from real records, and a variant field accepts
    any value)."""
    return F.try_variant_get(value, "$", "struct<__object_probe__:variant>").isNotNull()


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out a single time however often
    ``use`` names it.  Parsing a document is by far the dearest step here."""
    return F.get(F.transform(F.array(value), use), 0)


def parsed_object(body: Column) -> Column:
    """The document as a variant; NULL unless its text is one JSON object
    and nothing else.

    The variant parser stops after the first value it reads.  The text is
    therefore parsed as the first element of an array whose second element
    is the text's own hash: a text that ends the array early, or holds a
    second value, leaves something else in that place."""
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))

    def whole(both: Column) -> Column:
        document = F.try_variant_get(both, "$[0]", "variant")
        return F.when((F.try_variant_get(both, "$[1]", "bigint") == mark) & is_object(document), document)

    return once(pair, whole)


def observations_variant(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.observations", "array<variant>")


#: JSON as the standard has it, without the parser's usual leniency.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_RECORDS = "observations array<struct<__object_probe__:variant>>"


def is_one_value(body: Column) -> Column:
    """The text holds one JSON value and nothing else.  The value is followed
    by the text's own hash (see :func:`parsed_object`), and nothing is built."""
    mark = F.xxhash64(body).cast("string")
    return F.get_json_object(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")), "$[1]") == mark


def all_there(values: Column) -> Column:
    return values.isNotNull() & F.forall(values, lambda v: v.isNotNull())


def document_check(body: Column) -> Column:
    """``reason`` and ``n_records`` of a document.

    The reason is NULL for a valid document, else the first failing check:
    malformed_json, missing_observations, not_a_list, empty_list,
    non_object_element.  The count is the length of the ``observations``
    array, NULL when it is not one.

    Most documents are valid.  The typed parser proves that quickly; only what
    it does not accept is taken apart to find the reason."""
    records = F.from_json(body, _RECORDS, STRICT).getField("observations")
    size = once(records, lambda r: F.when(all_there(r) & (F.size(r) > 0), F.size(r)))
    valid = F.struct(F.lit(None).cast("string").alias("reason"), size.alias("n_records"))
    return once(
        F.when(is_one_value(body), valid),
        lambda v: F.when(v.getField("n_records").isNotNull(), v).otherwise(_rejection(body)),
    )


def _rejection(body: Column) -> Column:
    def outcome(both: Column) -> Column:
        parsed, arr = both.getField("parsed"), both.getField("arr")
        node = F.try_variant_get(parsed, "$.observations", "variant")
        reason = (
            F.when(parsed.isNull(), F.lit(MALFORMED))
            .when(node.isNull() | F.is_variant_null(node), F.lit(MISSING))
            .when(arr.isNull(), F.lit(NOT_A_LIST))
            .when(F.size(arr) == 0, F.lit(EMPTY))
            .when(F.exists(arr, lambda e: ~is_object(e)), F.lit(NON_OBJECT))
        )
        return F.struct(reason.alias("reason"), F.size(arr).cast("int").alias("n_records"))

    return once(parsed_object(body), lambda p: once(_with_array(p), outcome))


def _with_array(parsed: Column) -> Column:
    return F.struct(parsed.alias("parsed"), observations_variant(parsed).alias("arr"))


def rejection_reason(body: Column) -> Column:
    return document_check(body).getField("reason")


def _record_type(fields) -> T.StructType:
    # Text fields are read as variants so that a value of another JSON type
    # can be told apart from a string (see text_of); numbers are typed by
    # the parser, which leaves a token of the wrong kind NULL.
    names = {raw: t for raw, _, t in fields}
    cols = [
        T.StructField(raw, T.VariantType() if isinstance(t, T.StringType) else t) for raw, t in names.items()
    ]
    cols += [
        T.StructField("valid_time_gmt", T.LongType()),
        T.StructField("date", T.VariantType()),
    ]
    return T.StructType(cols)


def text_of(value: Column) -> Column:
    """The string held by a variant; NULL for JSON null, numbers, objects
    and arrays."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def field_value(record: Column, raw: str, data_type: T.DataType) -> Column:
    value = record.getField(raw)
    if isinstance(data_type, T.StringType):
        return text_of(value)
    return value.cast(data_type)


RECORD_TYPE = _record_type(READING_FIELDS)
ROLLUP_RECORD_TYPE = _record_type(ROLLUP_READING_FIELDS)
HISTORY_RECORD_TYPE = _record_type(HISTORY_READING_FIELDS)


def _with_observations(record_type: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("observations", T.ArrayType(record_type))])


def day_records(body: Column, record_type: T.StructType = RECORD_TYPE) -> Column:
    """The typed ``observations`` array of a daily document."""
    return F.from_json(body, _with_observations(record_type)).getField("observations")


def checked_records(body: Column, record_type: T.StructType) -> Column:
    """``reason`` and ``n_records`` of a document (see :func:`document_check`)
    with its typed ``records``, NULL unless it is valid.

    A single parse serves most documents: the text stands in an array before
    its own hash (see :func:`parsed_object`), and a whole document leaves both
    in place.  Any other is checked and typed on its own."""
    mark = F.xxhash64(body)
    element = _with_observations(record_type).add("__mark__", T.LongType())
    text = F.concat(F.lit('{"pair":['), body, F.lit(',{"__mark__":'), mark.cast("string"), F.lit("}]}"))
    parsed = F.from_json(text, T.StructType().add("pair", T.ArrayType(element)), STRICT).getField("pair")

    def whole(pair: Column) -> Column:
        records = F.get(pair, 0).getField("observations")
        marked = (F.size(pair) == 2) & (F.get(pair, 1).getField("__mark__") == mark)
        return F.when(marked & all_there(records) & (F.size(records) > 0), records)

    def outcome(reason: Column, size: Column, records: Column) -> Column:
        return F.struct(reason.alias("reason"), size.alias("n_records"), records.alias("records"))

    def apart(check: Column) -> Column:
        reason = check.getField("reason")
        return outcome(reason, check.getField("n_records"), F.when(reason.isNull(), day_records(body, record_type)))

    return once(
        once(parsed, whole),
        lambda records: F.when(
            records.isNotNull(), outcome(F.lit(None).cast("string"), F.size(records), records)
        ).otherwise(once(document_check(body), apart)),
    )


def month_check(body: Column) -> Column:
    """``reason`` of a monthly document, NULL when it has an outer array, and
    ``regular``: every element of it holds an array of records."""
    days = F.from_json(body, f"observations array<struct<{_RECORDS.replace(' ', ':', 1)}>>", STRICT)
    regular = once(
        days.getField("observations"),
        lambda d: all_there(d) & F.forall(d, lambda day: all_there(day.getField("observations"))),
    )

    def reason(parsed: Column) -> Column:
        return F.when(parsed.isNull(), F.lit(MALFORMED)).when(observations_variant(parsed).isNull(), F.lit(NO_ARRAY))

    return once(
        is_one_value(body) & regular,
        lambda r: F.struct(
            F.when(~F.coalesce(r, F.lit(False)), once(parsed_object(body), reason)).alias("reason"),
            F.coalesce(r, F.lit(False)).alias("regular"),
        ),
    )


def month_days(body: Column, regular: Column) -> Column:
    """The outer array of a monthly document, each element holding the typed
    records of one day.

    A regular document is typed as a whole.  In any other, each record is
    typed on its own: what is no record is left out, and an element that is no
    day has NULL records, while the others keep theirs."""
    days = T.StructType([T.StructField("observations", T.ArrayType(_with_observations(HISTORY_RECORD_TYPE)))])

    def typed(day: Column) -> Column:
        records = F.filter(observations_variant(day), is_object)
        records = F.transform(records, lambda r: F.from_json(F.to_json(r), HISTORY_RECORD_TYPE))
        return F.struct(records.alias("observations"))

    return F.when(regular, F.from_json(body, days).getField("observations")).otherwise(
        F.transform(observations_variant(parsed_object(body)), typed)
    )


def reading_columns(record: Column, fields=READING_FIELDS) -> list[Column]:
    """The typed reading columns of one record, in table order."""
    return [field_value(record, raw, t).alias(col) for raw, col, t in fields]
