"""Validation and extraction helpers for raw JSON text, used before a schema is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_LINE = r"(?s)\A\s*(\{.*\})\s*+,?\s*\z"
DELIMITER_LINE = r"\A\s*+[\[\]]?\s*\z"
ARRAY_START = r"\A\s*\["
QUOTED_OBJECT = r'"\{(\\"|\}")'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value; never null.

    Spark's parsers stop after the first value and return partial results for malformed input. To
    detect both cases, the text is wrapped in an object whose last field is a checksum of the text.
    The parser only reaches the checksum if the text is one valid value with no trailing content.
    """
    checksum = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit('{"value":'), text, F.lit(',"seal":'), checksum.cast("string"), F.lit("}")
    )
    return F.from_json(wrapped_json, "seal bigint", STRICT_JSON)["seal"].eqNullSafe(
        checksum
    )


def is_single_json_array(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON array; never null."""
    return text.rlike(ARRAY_START) & is_one_value(text)


def extract_array_elements(json_array: Column) -> Column:
    """Extract a JSON array's elements as strings; only objects pass ``is_object_element``.

    Spark unquotes string elements, so a string containing JSON looks like an object. The rare
    arrays that may contain such a string are parsed again to null out their string elements.
    """
    elements = F.from_json(json_array, "array<string>")
    non_string_elements = F.zip_with(
        elements,
        F.coalesce(F.from_json(json_array, "array<variant>"), F.array()),
        lambda text, variant: F.when(
            ~F.schema_of_variant(variant).eqNullSafe("STRING"), text
        ),
    )
    return F.when(json_array.rlike(QUOTED_OBJECT), non_string_elements).otherwise(
        elements
    )


def is_object_element(text: Column) -> Column:
    """Check whether an element returned by ``extract_array_elements`` is a JSON object."""
    return (text.startswith('{"') & text.endswith("}")) | (text == "{}")


def is_delimiter_line(line: Column) -> Column:
    """Check whether a line is null, blank or a single square bracket rather than a record."""
    return line.isNull() | line.rlike(DELIMITER_LINE)


def extract_object_text(line: Column) -> Column:
    """Strip outer whitespace and one trailing comma from a ``{...}`` line; otherwise return ''."""
    return F.regexp_extract(line, OBJECT_LINE, 1)
