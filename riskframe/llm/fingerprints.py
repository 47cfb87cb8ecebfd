"""Text fingerprinting with content-defined chunking, based on FastCDC (Xia et al., 2016).

A rolling gear hash covers the last 16 bytes, and a chunk ends where the hash falls below a threshold. Boundaries
depend only on local content, so an insertion or deletion affects only nearby chunks. Normalised chunking keeps
sizes close to the target by using a stricter threshold before the target size and a looser one after it.

A fingerprint is the set of a text's chunks, stored as sorted little-endian 64-bit entries. Each entry holds a
digest in its high 56 bits and the chunk length, in bytes, in its low 8 bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskframe.llm.documents import make_text_udf, text_or_empty
from riskframe.llm.ragged import RaggedArray, to_python_list

WINDOW = 16
LENGTH_MASK = 0xFF

# A fixed pseudo-random number for each byte value. Fingerprints are comparable only if built with the same table.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> WINDOW for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. Only the last chunk of a text may be shorter than ``min_size``."""

    min_size: int = 16
    target_size: int = 48
    max_size: int = 192
    normalisation: int = 2

    def __post_init__(self) -> None:
        if (
            not WINDOW
            <= self.min_size
            <= self.target_size
            <= self.max_size
            <= LENGTH_MASK
        ):
            raise ValueError(
                f"Chunk sizes must not decrease, and must lie between {WINDOW} and {LENGTH_MASK}."
            )

    def limits(self) -> tuple[int, int]:
        """Return the hash thresholds for a chunk boundary before and after the target size."""
        base_threshold = (1 << WINDOW) // self.target_size
        return base_threshold // self.normalisation, base_threshold * self.normalisation


def with_fingerprints(
    documents_df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Add a binary column ``output_col`` containing the fingerprint of ``text_col``.

    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint. Rows are processed
    independently, without a shuffle: null ids and duplicate rows pass through, and empty input gives empty output.
    Long texts are not truncated; the fingerprint is about one eighth the size of the text.
    """
    fingerprint_udf = make_text_udf(
        lambda batches: (_compute_fingerprints(texts, config) for texts in batches),
        "binary",
    )
    return documents_df.withColumn(output_col, fingerprint_udf(text_or_empty(text_col)))


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of distinct chunks in ``fingerprint`` that also occur in ``other``, weighted by length.

    An empty fingerprint scores 1 against another empty fingerprint and 0 otherwise. Null is treated as empty.
    """

    def score_batch(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _compute_containment,
                to_python_list(fingerprints),
                to_python_list(others),
            ),
            pa.float64(),
        )

    return arrow_udf(score_batch, "double")(fingerprint, other)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every offset, vectorised by doubling the window four times."""
    hashes, width = GEAR[data], 1
    while width < WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _compute_fingerprints(texts: pa.Array, config: ChunkingConfig) -> pa.Array:
    data = RaggedArray.from_bytes(texts)
    content = data.values.tobytes()
    hashes = gear_hashes(data.values)
    # Cut points are at least one window into a chunk, so bytes from the previous text cannot affect them.
    early_cuts, late_cuts = (
        (hashes < threshold).tobytes() for threshold in config.limits()
    )
    min_size = config.min_size
    target_size = config.target_size
    max_size = config.max_size

    fingerprints, start = [], 0
    for text_end in data.offsets[1:].tolist():
        entries = set()
        while start < text_end:
            end = early_cuts.find(1, start + min_size - 1, start + target_size) + 1
            end = min(
                end
                or late_cuts.find(1, start + target_size, start + max_size) + 1
                or start + max_size,
                text_end,
            )
            entries.add(
                xxhash.xxh3_64_intdigest(content[start:end]) & ~LENGTH_MASK
                | end - start
            )
            start = end
        fingerprints.append(np.array(sorted(entries), "<u8").tobytes())
    return pa.array(fingerprints, pa.binary())


def _compute_containment(fingerprint: bytes | None, other: bytes | None) -> float:
    if not fingerprint or not other:
        return float(not fingerprint and not other)
    entries = np.frombuffer(fingerprint, "<u8")
    other_entries = np.frombuffer(other, "<u8")
    is_shared = (
        other_entries.take(np.searchsorted(other_entries, entries), mode="clip")
        == entries
    )
    lengths = entries & LENGTH_MASK
    return float(lengths[is_shared].sum() / lengths.sum())
