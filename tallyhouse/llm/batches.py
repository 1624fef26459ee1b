"""Moving columns between Spark and Python tasks in bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of text turned into Python objects at once hold about this many characters.
SLICE_CHARS = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose texts hold about SLICE_CHARS, one row at least."""
    lengths = pc.binary_length(batch.column(column)).to_pylist()
    first = held = 0
    for i, n in enumerate(lengths):
        if held and held + (n or 0) > SLICE_CHARS:
            yield batch.slice(first, i - first)
            first, held = i, 0
        held += n or 0
    if first < len(lengths):
        yield batch.slice(first)


def map_text(
    df: DataFrame,
    start: Callable[[], Callable[[pa.RecordBatch], dict[str, Iterable]]],
    schema: str,
    column: str | None = "text",
) -> DataFrame:
    """Apply a function to slices of ``df`` inside the tasks.

    ``start`` runs once in each task and returns the function that turns a
    slice into columns by name; tables that are costly to build live there.
    ``column`` is the text whose length bounds a slice; without one, whole Arrow
    batches are passed on.
    """
    arrow = arrow_schema_of(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for part in text_slices(batch, column) if column else [batch]:
                out = apply(part)
                yield pa.record_batch(
                    [_array(out[f.name], f.type) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    key: str,
    apply: Callable[[dict[str, np.ndarray]], list[np.ndarray] | None],
    schema: str,
    together: bool = False,
) -> DataFrame:
    """Apply a function to the rows of each value of ``key``, given as arrays by column.

    Made for very many small groups: rows arrive sorted, and a group costs no
    conversion of its own. A whole group is held in memory. Returned arrays are
    the columns of ``schema``; None stands for no rows. With ``together``, the
    function gets many whole groups at once.
    """
    arrow = arrow_schema_of(schema)

    def columns(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []  # parts of a group that may go on

        def results(groups: Iterable[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            out = [x for g in groups if (x := apply(g)) is not None]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

        def joined() -> dict[str, np.ndarray]:
            return {n: np.concatenate([h[n] for h in held]) for n in held[0]}

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = columns(batch)
            keys = rows[key]
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            if together and len(cuts) > 4:
                cuts = [0, cuts[1], cuts[-2], cuts[-1]]
            parts = [{n: v[a:b] for n, v in rows.items()} for a, b in zip(cuts, cuts[1:])]
            if held and held[0][key][0] == keys[0]:
                held.append(parts.pop(0))
                if not parts:
                    continue
            if held:
                parts.insert(0, joined())
            held = [parts.pop()]
            yield from results(parts)
        if held:
            yield from results([joined()])

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def _array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def arrow_schema_of(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
