"""Station id normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from spokehouse.schema import UNKNOWN_STATION

# Values that spreadsheet tools write in place of a missing id.
_PLACEHOLDERS = ("nan", "None")

_ID_WITHOUT_PADDING = (
    rf"(?sU)^\s*+(?:{'|'.join(_PLACEHOLDERS)}|(.*?))(?:\.0++)?_*+\s*+\z"
)

# Fast path: most ids end in a number and are already normalized. This check costs a quarter as much as cleaning.
_ALREADY_NORMALIZED = r"^\w.*[1-9]0*\z"


def normalize_station_id(raw_id: Column, passes: int = 1) -> Column:
    """Strip surrounding whitespace, then trailing underscores, then one trailing ``.0``, ``.00``, ...

    Placeholders and empty strings become null. Other digits are preserved, so ``5329.10`` is unchanged.
    One pass can expose more padding (``7_.0`` becomes ``7_``), so ``passes`` sets how many to apply.
    """
    cleaned = raw_id
    for _ in range(passes):
        cleaned = regexp_extract(cleaned, _ID_WITHOUT_PADDING, 1)
    return when(raw_id.rlike(_ALREADY_NORMALIZED), raw_id).otherwise(
        nullif(cleaned, lit(""))
    )


def fill_unknown_station_id(station_id: Column) -> Column:
    """Replace a null id with the warehouse's unknown-station sentinel."""
    return coalesce(station_id, lit(UNKNOWN_STATION))


def is_known(column: str) -> Column:
    """Check that a fact row's station id is not the unknown-station sentinel."""
    return col(column) != UNKNOWN_STATION
