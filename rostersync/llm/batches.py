"""Run a small Arrow function over a table, one record batch at a time.

Texts travel as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` lower and
split ASCII only, which is the word rule the operators use, and skip decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))

# ASCII letters in lower case, everything else unchanged.
LOWER = bytes.maketrans(_UPPER, _LOWER)

# Lower-case words of ASCII letters, digits and any non-ASCII character; the rest is a space.
ALNUM = bytes(
    b + 32 if b in _UPPER else b if b in _LOWER or 48 <= b < 58 or b >= 128 else 32
    for b in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-case words ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` of a text."""
    return text.translate(ALNUM).split()


def add_columns(
    df: DataFrame,
    inputs: dict[str, str],
    make: Callable[[dict[str, list]], dict[str, list]],
    added: str,
) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string) that ``make`` computes by batch.

    ``inputs`` maps the names ``make`` reads to columns of ``df``; string columns
    arrive as bytes, null as None.  Other columns of ``df`` pass through untouched; one
    with the name of an added column is replaced.
    """
    new = T._parse_datatype_string(added)
    hidden = {k: f"__in_{i}" for i, k in enumerate(inputs)}
    kinds = dict(df.dtypes)
    passed = df.drop(*(f.name for f in new))
    wide = df.select(*(F.col(f"`{c}`") for c in passed.columns), *(
        (F.col(f"`{c}`").cast("binary") if kinds[c] == "string" else F.col(f"`{c}`")).alias(hidden[k])
        for k, c in inputs.items()
    ))
    names, wanted = passed.columns, [(f.name, f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                made = make({k: batch.column(h).to_pylist() for k, h in
                             ((k, batch.schema.get_field_index(h)) for k, h in hidden.items())})
                arrays = [batch.column(i) for i in range(len(names))]
                arrays += [pa.array(made[n], to_arrow_type(t)) for n, t in wanted]
                yield pa.RecordBatch.from_arrays(arrays, names + [n for n, _ in wanted])

    return wide.mapInArrow(run, T.StructType(passed.schema.fields + new.fields))
