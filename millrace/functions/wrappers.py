"""The layers that faulty producers put around a payload: byte order marks, quoting and Base64."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.json_shapes import DOUBLE_QUOTED, mask_string_values
from millrace.functions.payloads import STRICT_NUMBER_OPTIONS

BYTE_ORDER_MARK = "\ufeff"


def is_quoted(text: Column) -> Column:
    """Check whether text consists of a single double-quoted string."""
    return text.rlike(rf"\A\s*+{DOUBLE_QUOTED}\s*+\z")


def is_base64(text: Column) -> Column:
    """Check whether text is a non-empty, standard, padded Base64 string."""
    return text.rlike(r"\A[A-Za-z0-9+/]++={0,2}\z") & (F.octet_length(text) % 4 == 0)


def unwrap(text: Column) -> Column:
    """Remove all encoding layers from text, regardless of their number or order."""

    def unwrap_layer(state: Column, _: Column) -> Column:
        inner = state["inner"]
        return F.when(inner.isNull(), state).otherwise(
            _build_layers_struct(inner, _unwrap_once(inner))
        )

    # Size bounds the layer count. Base64 adds a third. Quoting can add less using numeric escapes,
    # but each layer must escape two more characters, so k layers add at least k**2 bytes.
    size = F.octet_length(text) + 1
    iterations = F.array_repeat(
        F.lit(True), (F.log(4 / 3, size) + 2 * F.sqrt(size)).cast("int")
    )
    return F.aggregate(iterations, _build_layers_struct(text, text), unwrap_layer)[
        "outer"
    ]


def payload_items(text: Column) -> Column:
    """Return a payload's candidate messages: its JSON array elements, or else the text itself.

    Array positions are preserved, and non-object elements become null.
    """
    objects = F.zip_with(
        _parse_array_elements(text),
        _parse_array_elements(mask_string_values(text)),
        lambda element, masked: F.when(masked.startswith("{"), element),
    )
    return F.when(text.rlike(r"\A\s*+\["), objects).otherwise(F.array(text))


def _unwrap_once(text: Column) -> Column:
    unquoted = F.get(F.from_json(_wrap_in_brackets(text), "array<string>"), 0)
    decoded = F.try_validate_utf8(F.unbase64(text).cast("string"))
    return F.when(is_quoted(text), unquoted).when(is_base64(text), decoded)


def _parse_array_elements(text: Column) -> Column:
    # The parser ignores trailing text after a root value. Wrapping the array in an object with a
    # required sentinel key after it makes trailing text an error. The key is the input's own
    # hash, so the input cannot contain it.
    sentinel = F.sha2(text, 256)
    wrapped = F.concat(F.lit('{"items":'), text, F.lit(',"'), sentinel, F.lit('":[]}'))
    members = F.from_json(wrapped, "map<string,array<string>>", STRICT_NUMBER_OPTIONS)
    return F.when(
        F.map_keys(members) == F.array(F.lit("items"), sentinel), members["items"]
    )


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _build_layers_struct(outer: Column, inner: Column) -> Column:
    return F.struct(
        outer.alias("outer"), F.ltrim(inner, F.lit(BYTE_ORDER_MARK)).alias("inner")
    )
