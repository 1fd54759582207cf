"""Text spans, stored as arrays of structs with ``kind``, ``start`` and ``end`` (code point offsets, end exclusive)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}


def find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of the texts that contain a match for an RE2 pattern, in one vectorized linear pass."""
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    ).tolist()


def build_span_report(df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, span count per base kind, checksum of the base spans and serialized ``spans``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", *[span[field] for field in SPAN_FIELDS]),
            ),
            ",",
        )

    return df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
