"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, get

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(json_col: str, fields: str) -> Column:
    """Parse the JSON object in ``json_col`` into a struct of ``fields``; null unless the entire string is valid JSON.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the string is wrapped in an
    envelope with a final sentinel field that is only parsed if nothing follows the document.
    """
    envelope = expr(f"""concat('{{"document":', {json_col}, ',"closed":true}}')""")
    parsed = from_json(
        envelope,
        f"array<struct<document: struct<{fields}>, closed: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return get(F.filter(parsed, lambda element: element["closed"]), 0)["document"]
