"""String cleaning functions shared by models and reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, translate

from tillhouse.functions import ColumnOrName

UNKNOWN = "Unknown"


def coalesce_unknown(label: ColumnOrName) -> Column:
    """Replace null labels with 'Unknown'. Apply before grouping so null and 'Unknown' form one group."""
    return coalesce(label, lit(UNKNOWN))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only; Unicode case folding would conflate e.g. the Kelvin sign and K."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
