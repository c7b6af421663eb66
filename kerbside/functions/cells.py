"""Map cell key helpers. The lookup table stores cell IDs as integers, and trips as hex strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_KEY_PATTERN = r"^[0-9a-f]{15}\z"


def _lower_hex_digits(text: Column) -> Column:
    # Unlike lower(), this doesn't make every executor load the Unicode case tables first.
    return F.translate(text, "ABCDEF", "abcdef")


def to_cell_key(cell_id: Column | str) -> Column:
    """Format a numeric cell ID as lowercase hex, without prefix or padding."""
    return _lower_hex_digits(F.hex(cell_id))


def normalize_cell_key(key: Column | str) -> Column:
    """Trim surrounding spaces from ``key`` and lowercase its hex digits."""
    return _lower_hex_digits(F.trim(key))


def is_well_formed_cell_key(key: Column) -> Column:
    """Check that ``key`` has the cell key format, whether or not it is in the lookup table."""
    return key.rlike(CELL_KEY_PATTERN)
