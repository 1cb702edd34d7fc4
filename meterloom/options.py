"""Configuration for the jobs that read uploads and write exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterloom.functions.cells import NULL_TOKENS
from meterloom.functions.clock import PACIFIC, Clock

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class Options:
    """Parsing options and the size thresholds for splitting a file across tasks.

    Attributes:
        clock: Time zone of the meter clocks and the time shift to apply to their readings.
        null_tokens: Cell values to treat as null.
        unit_overrides: Overrides for the standard units: ``override_id``, ``point_name``, ``units``.
        block_bytes: CSV files larger than this are read by multiple tasks.
        large_export_bytes: Data files that may exceed this size are rendered by multiple tasks.
    """

    clock: Clock = PACIFIC
    null_tokens: tuple[str, ...] = NULL_TOKENS
    unit_overrides: DataFrame | None = None
    block_bytes: int = 4 * MEBIBYTE
    large_export_bytes: int = 32 * MEBIBYTE


DEFAULTS = Options()
