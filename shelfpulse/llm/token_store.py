"""Parquet storage for a tokenized corpus, with selective reads of documents, token ranges or document lengths.

``documents`` has one file per shard and one row per document, in ascending ``doc_id`` order. Token ids are a
dictionary-encoded list column; document ids, offsets and lengths are delta-encoded. Row groups and pages have bounded
sizes and page indexes, so a filter on ``doc_id`` or on a position reads only the pages that it needs. ``shards``
records each shard's start offset in the global token stream; it is written last and so marks the store as complete.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpulse.llm.batches import (
    Batches,
    map_batches,
    map_texts,
    lengths_to_offsets,
    slice_text_batches,
)
from shelfpulse.llm.documents import select_id_and_text
from shelfpulse.llm.encoding import Encoder, pack_token_ids, append_eos_token
from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime import filesystem

DOCUMENT_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
DELTA_ENCODED_COLUMNS = ("doc_id", "offset", "n_tokens")


@dataclass(frozen=True)
class StoreLayout:
    """Parquet layout settings. Smaller pages make selective reads cheaper and the files slightly larger."""

    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 512 * 1024
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "parquet.enable.dictionary": "true",
            # No filter uses min/max statistics on token ids, and collecting them adds overhead for every token.
            "parquet.column.statistics.enabled#token_ids.list.element": "false",
            "parquet.size.statistics.enabled": "false",
        } | {
            f"parquet.enable.dictionary#{name}": "false"
            for name in DELTA_ENCODED_COLUMNS
        }


class TokenStore:
    """Reader for :func:`write_token_store` output. Raises ``FileNotFoundError`` if it is missing or incomplete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not filesystem.exists(spark, f"{path}/shards/_SUCCESS"):
            raise FileNotFoundError(f"There is no finished token store at {path}")
        self.shards = spark.read.parquet(f"{path}/shards")
        self._rows = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{path}/documents")

    def _positioned(self, df: DataFrame, payload_col: str) -> DataFrame:
        joined_df = join_lookup(
            df, self.shards.select("shard", "start"), ["shard"], "inner"
        )
        return joined_df.select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            payload_col,
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each document."""
        return self._positioned(self._rows, "token_ids")

    def stretch(self, start: int, end: int) -> DataFrame:
        """Return :meth:`documents` clipped to the global token range ``[start, end)``."""
        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        shard_bounds = (
            self.shards.filter(overlaps_range)
            .agg(F.min("shard"), F.max("shard"), F.max("start"))
            .first()
        )
        first_shard, last_shard, last_shard_start = (
            value or 0 for value in shard_bounds
        )
        pruned_df = self._rows.filter(
            F.col("shard").between(first_shard, last_shard)
        ).filter(
            (F.col("shard") < last_shard) | (F.col("offset") < end - last_shard_start)
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlap_df = self._positioned(pruned_df, "token_ids").filter(overlaps_range)
        return overlap_df.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def checksums(self) -> DataFrame:
        """Return :meth:`documents` with token ids replaced by ``ids_crc32``, their CRC-32 as little-endian int32s."""

        def compute_crc32(id_lists: pa.ListArray) -> list[np.ndarray]:
            return [
                np.fromiter(
                    map(zlib.crc32, pack_token_ids(id_lists).to_pylist()), np.int64
                )
            ]

        return self._positioned(
            map_texts(self._rows, compute_crc32, "ids_crc32 long", ["token_ids"]),
            "ids_crc32",
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    eos_id: int,
    layout: StoreLayout = StoreLayout(),
) -> TokenStore:
    """Tokenize every row, append ``eos_id``, and write a store to ``path``, which must not already contain one.

    A null or empty text is stored as ``eos_id`` alone. Null document ids sort first, ties are broken by text hash,
    and duplicate rows are kept. Sorting happens before encoding because texts are smaller than their token ids.
    """

    def encode_shard(batches: Batches) -> Batches:
        n_tokens_written = 0
        for batch in slice_text_batches(batches):
            id_lists = append_eos_token(encoder(batch["text"]), eos_id)
            offsets = n_tokens_written + lengths_to_offsets(
                id_lists.value_lengths().to_numpy()
            )
            n_tokens_written = offsets[-1]
            token_columns = {
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": id_lists,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"]} | token_columns
            )

    sort_keys = ["doc_id", "text_hash", "origin"]
    df = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    df = df.select("doc_id", F.spark_partition_id().alias("shard"), "text")
    encoded_df = map_batches(df, encode_shard, DOCUMENT_SCHEMA)
    encoded_df.write.options(**layout.writer_options()).parquet(f"{path}/documents")

    stored_df = docs.sparkSession.read.schema(DOCUMENT_SCHEMA).parquet(
        f"{path}/documents"
    )
    shards_df = stored_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards_df.withColumn("start", shard_start).write.parquet(f"{path}/shards")
    return TokenStore(docs.sparkSession, path)
