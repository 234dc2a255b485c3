"""Row-wise work on document texts, in Arrow batches.

Texts are handed over as UTF-8 bytes: Python's ``bytes.lower`` and ``bytes.split`` touch exactly
A-Z and the six ASCII white-space characters, whatever else a text holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Name of the text in the batches, apart from the columns that are kept.
TEXT = "__text__"
# Texts handed to a function at once, in bytes; one longer text makes a batch of its own.
BATCH_BYTES = 32 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(batch.column(TEXT)).to_pylist()):
        if held and held + (n or 0) > BATCH_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    yield batch.slice(start)


def map_texts(docs: DataFrame, compute: Callable[[list[bytes]], Sequence[Sequence]], columns: str,
              keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row plus the columns that ``compute`` derives from its text.

    ``compute`` takes the texts of a batch (a null text counts as empty) and returns one sequence
    per entry of ``columns``, which names and types them as in ``"n_words long, kept boolean"``.
    Other columns of ``docs`` are neither read nor returned.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias(TEXT))
    added = StructType.fromDDL(columns)
    schema = StructType([*(rows.schema[c] for c in keep), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        for whole in batches:
            for batch in _slices(whole):
                found = compute(batch.column(TEXT).to_pylist())
                made = [pa.array(v, type=t.type) for v, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), *made], names=schema.names)

    return rows.mapInArrow(run, schema)
