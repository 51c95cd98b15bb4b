"""Find every occurrence of the tokens that appear more than once in a corpus.

Most tokens occur once, and a row per token costs far more to shuffle than to compute. Each task
therefore packs its records into one binary block per token bucket, and Spark shuffles the blocks
by bucket. Repeated records stay packed, in blocks that can be regrouped by token or by document.
To handle skew, a token that is frequent within a task is pre-aggregated into one summary record for
its bucket. Its individual records are salted across all buckets and get their totals from a join
whose skewed partitions can be split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from welltally.llm.arrays import RaggedArray, run_start_mask
from welltally.llm.shingles import mix64
from welltally.llm.workspace import MIB, Workspace

BLOCK_SCHEMA = "bucket int, records binary"
BUCKET_TEXT_BYTES = 12 * MIB
# Records packed per batch. Tokens reaching FREQUENT_TOKEN_THRESHOLD in a batch are pre-aggregated.
PACKED_RECORDS = 400_000
FREQUENT_TOKEN_THRESHOLD = 32
# Sentinel weights: a record already counted in its token's summary, and a pass-through record.
SPREAD, UNCOUNTED = 0, -1
# Lehmer generator constants, so that Spark and NumPy assign documents to the same buckets.
MODULUS, MULTIPLIER = 2**31 - 1, 950_706_376

RecordConverter = Callable[[np.ndarray], pa.Table]


def choose_bucket_count(texts: DataFrame) -> int:
    """Return a bucket count that uses every core and lets each bucket's tokens fit in one task."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        ceil(total_bytes / BUCKET_TEXT_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def records_to_table(records: np.ndarray) -> pa.Table:
    """Convert a structured array to an Arrow table with one column per field."""
    return pa.table(
        {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}
    )


@dataclass(frozen=True)
class RepeatedTokenFinder:
    """Find repeated tokens in records of ``token``, ``doc_id``, ``place`` and integer ``fields``.

    ``place`` is the token's position in its document. For fields also listed in ``least``, the
    minimum per token is computed as well. ``largest`` bounds the absolute value of the extra fields
    and determines their integer width.
    """

    buckets: int
    fields: tuple[str, ...]
    least: tuple[str, ...] = ()
    largest: int = 2**31 - 1

    @property
    def _own(self) -> list[tuple]:
        field_dtype = np.min_scalar_type(-self.largest - 1)
        fields = ((name, field_dtype) for name in self.fields)
        return [("token", "<i8"), ("doc_id", "<i8"), *fields, ("place", "<i4")]

    @property
    def _common(self) -> list[tuple]:
        min_fields = ((f"least_{name}", dict(self._own)[name]) for name in self.least)
        return [
            ("holders", "<i4"),
            ("first_doc_id", "<i8"),
            ("first_place", "<i4"),
            *min_fields,
        ]

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype([*self._own, ("weight", "<i4")])

    @property
    def counted_dtype(self) -> np.dtype:
        """The dtype of a counted record: its own fields, followed by its token's aggregates."""
        return np.dtype(self._own + self._common)

    def records(self, token: np.ndarray, **columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array with one record per 64-bit ``token``."""
        records = np.zeros(len(token), self._dtype)
        for name, values in {
            "token": token.view(np.int64),
            "weight": 1,
            **columns,
        }.items():
            records[name] = values
        return records

    def pack(self, chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pack a task's records into rows of ``BLOCK_SCHEMA``."""
        buffer, count = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            if (count := count + len(chunk)) >= PACKED_RECORDS:
                yield self._blocks(buffer)
                buffer, count = [], 0
        if buffer:
            yield self._blocks(buffer)

    def find(self, blocks: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the result of :meth:`count` as one row per record."""
        return self.count(blocks, workspace).rows()

    def count(self, blocks: DataFrame, workspace: Workspace) -> Repeated:
        """Count records per token and return the packed records of repeated tokens.

        ``holders`` is the token's record count, ``first_doc_id`` and ``first_place`` locate its
        earliest occurrence, and ``least_<field>`` is its minimum for each field in ``least``.
        """
        record_cols = list(dict(self._own))
        aggregate_cols = list(dict(self._common))

        def count_bucket(bucket: pa.Table) -> pa.Table:
            return self._counted(_unpack_blocks(bucket, self._dtype))

        schema = from_arrow_schema(self._counted(np.zeros(0, self._dtype)).schema)
        counted = workspace.store(
            _group_by_bucket(blocks, "bucket", self.buckets).applyInArrow(
                count_bucket, schema
            )
        )
        summaries = workspace.store(
            counted.where("holders > 1").select("token", *aggregate_cols)
        )
        salted = counted.where(F.col("weight") == SPREAD).select(record_cols)
        frequent = workspace.store(salted.join(summaries.hint("shuffle_hash"), "token"))
        return Repeated(self, counted, frequent)

    def document_blocks(self, counted: np.ndarray) -> pa.RecordBatch:
        """Pack ``counted`` records into one block per ``doc_bucket``."""
        bucket_ids = counted["doc_id"] % MODULUS * MULTIPLIER % MODULUS % self.buckets
        return self._dealt(counted, bucket_ids, "doc_bucket")

    def _blocks(self, chunks: list[np.ndarray]) -> pa.RecordBatch:
        records = self._joined(chunks)
        tokens = np.ascontiguousarray(records["token"])
        has_weight = records["weight"] > 0
        sorted_tokens = np.sort(tokens[has_weight])
        shifted = sorted_tokens[FREQUENT_TOKEN_THRESHOLD - 1 :]
        frequent = shifted[shifted == sorted_tokens[: len(shifted)]]
        frequent = pa.array(frequent[run_start_mask(frequent)])
        is_frequent = np.asarray(pc.is_in(pa.array(tokens), frequent))
        frequent_idx = np.flatnonzero(is_frequent & has_weight)
        summaries = self._totals(
            records.take(frequent_idx[np.argsort(tokens[frequent_idx])])
        )[0]
        records["weight"][frequent_idx] = SPREAD
        records = self._joined([records, summaries])
        shuffle_keys = np.concatenate([tokens, summaries["token"]])
        salted_idx = np.flatnonzero(is_frequent | ~has_weight)
        shuffle_keys[salted_idx] = mix64(
            (records["doc_id"][salted_idx] << 20 ^ salted_idx).view(np.uint64)
        ).view(np.int64)
        return self._dealt(
            records,
            shuffle_keys - shuffle_keys // self.buckets * self.buckets,
            "bucket",
        )

    def _dealt(
        self, records: np.ndarray, bucket_ids: np.ndarray, bucket_col: str
    ) -> pa.RecordBatch:
        sizes = np.bincount(bucket_ids)
        non_empty = np.flatnonzero(sizes)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        blocks = RaggedArray.of_lengths(records.take(order), sizes[non_empty])
        return pa.record_batch(
            {bucket_col: non_empty.astype(np.int32), "records": blocks.to_binary()}
        )

    def _joined(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
            self._dtype
        )

    def _counted(self, packed: np.ndarray) -> pa.Table:
        """Count a bucket: blocks of repeated records, plus rows for summaries and weights <= 0."""
        has_weight = packed["weight"] > 0
        order = np.flatnonzero(has_weight)
        tokens = np.ascontiguousarray(packed["token"])
        order = order[np.argsort(tokens[order])]
        is_run_start = run_start_mask(tokens[order])
        is_singleton = (
            is_run_start
            & np.append(is_run_start[1:], True)
            & (packed["weight"] == 1)[order]
        )
        records = packed.take(order[~is_singleton])
        totals, token_idx = self._totals(records)

        counted = np.empty(len(records), self.counted_dtype)
        for name, _ in self._own:
            counted[name] = records[name]
        for (name, _), source_field in zip(
            self._common, ("weight", "doc_id", "place", *self.least)
        ):
            counted[name] = totals[source_field].take(token_idx)
        is_summary = records["weight"] > 1
        summaries = counted.compress(is_summary)
        blocks = pa.table(self.document_blocks(counted.compress(~is_summary)))
        bucket_ids = np.resize(totals["token"][:1] % self.buckets, len(blocks)).astype(
            np.int32
        )
        tables = [
            blocks.append_column("bucket", pa.array(bucket_ids)),
            records_to_table(summaries.compress(run_start_mask(summaries["token"]))),
            records_to_table(packed.compress(~has_weight)),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def _totals(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a summary per token and each record's summary index, for token-sorted records."""
        is_run_start = run_start_mask(records["token"])
        starts = np.flatnonzero(is_run_start)
        token_idx = np.cumsum(is_run_start) - 1
        totals = records.take(starts)
        weights = np.add.reduceat(records["weight"].astype(np.int64), starts)
        totals["weight"] = pa.array(weights).cast(pa.int32())
        for name in ("doc_id", *self.least):
            totals[name] = np.minimum.reduceat(
                np.ascontiguousarray(records[name]), starts
            )
        in_first_doc = records["doc_id"] == totals["doc_id"].take(token_idx)
        positions = np.where(in_first_doc, records["place"], np.iinfo(np.int32).max)
        totals["place"] = np.minimum.reduceat(positions, starts)
        return totals, token_idx


@dataclass(frozen=True)
class Repeated:
    """Stored result of :meth:`RepeatedTokenFinder.count`: blocks, plus ``frequent`` token rows."""

    repeats: RepeatedTokenFinder
    counted: DataFrame
    frequent: DataFrame

    def release(self, workspace: Workspace) -> None:
        """Remove the tables from the workspace that stored them."""
        workspace.release(self.counted, self.frequent)

    def uncounted(self) -> DataFrame:
        """Return ``token``, ``doc_id`` and ``place`` for the records with weight ``UNCOUNTED``."""
        return self.counted.where(F.col("weight") == UNCOUNTED).select(
            "token", "doc_id", "place"
        )

    def rows(self, tokens: DataFrame | None = None) -> DataFrame:
        """Return one row per record, optionally filtered to the given ``tokens``."""
        dtype = self.repeats.counted_dtype
        return self._rare(tokens, records_to_table).union(
            self._frequent(tokens).select(*dtype.names)
        )

    def by_document(
        self,
        convert: RecordConverter,
        schema: pa.Schema,
        tokens: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``convert`` to each document bucket; a document's records all share one bucket.

        If ``tokens`` is given, only records whose ``token`` appears in it are passed.
        """
        dtype = self.repeats.counted_dtype
        return self._documents(tokens).applyInArrow(
            lambda blocks: convert(_unpack_blocks(blocks, dtype)),
            from_arrow_schema(schema),
        )

    def beside(
        self,
        df: DataFrame,
        join_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup ``df`` and the records by document bucket; apply ``join_fn`` where both exist."""
        dtype = self.repeats.counted_dtype
        num_buckets = self.repeats.buckets

        def join_bucket(rows: pa.Table, blocks: pa.Table) -> pa.Table:
            if not (len(rows) and len(blocks)):
                return schema.empty_table()
            return join_fn(rows, _unpack_blocks(blocks, dtype))

        bucket = F.expr(
            f"int(pmod(doc_id, {MODULUS}L) * {MULTIPLIER} % {MODULUS} % {num_buckets})"
        )
        grouped_rows = _group_by_bucket(
            df.withColumn("doc_bucket", bucket), "doc_bucket", num_buckets
        )
        return grouped_rows.cogroup(self._documents()).applyInArrow(
            join_bucket, from_arrow_schema(schema)
        )

    def _blocks(self, bucket_col: str) -> DataFrame:
        return self.counted.where(F.col(bucket_col).isNotNull()).select(
            bucket_col, "records"
        )

    def _frequent(self, tokens: DataFrame | None) -> DataFrame:
        if tokens is None:
            return self.frequent
        return self.frequent.join(tokens.hint("shuffle_hash"), "token", "semi")

    def _rare(self, tokens: DataFrame | None, convert: RecordConverter) -> DataFrame:
        """Apply ``convert`` to the records stored in blocks, one token bucket at a time."""
        dtype = self.repeats.counted_dtype
        num_buckets = self.repeats.buckets
        schema = from_arrow_schema(convert(np.zeros(0, dtype)).schema)

        def filter_and_convert(blocks: pa.Table, requested: pa.Table) -> pa.Table:
            records = _unpack_blocks(blocks, dtype)
            record_tokens = pa.array(np.ascontiguousarray(records["token"]))
            return convert(
                records.take(
                    np.flatnonzero(pc.is_in(record_tokens, requested["token"]))
                )
            )

        blocks = _group_by_bucket(self._blocks("bucket"), "bucket", num_buckets)
        if tokens is None:
            return blocks.applyInArrow(
                lambda group: convert(_unpack_blocks(group, dtype)), schema
            )
        bucket = F.pmod("token", F.lit(num_buckets)).cast("int").alias("bucket")
        grouped_tokens = _group_by_bucket(
            tokens.select("token", bucket), "bucket", num_buckets
        )
        return blocks.cogroup(grouped_tokens).applyInArrow(filter_and_convert, schema)

    def _documents(self, tokens: DataFrame | None = None) -> GroupedData:
        finder = self.repeats

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield finder.document_blocks(_to_records(batch, finder.counted_dtype))

        if tokens is None:
            blocks = self._blocks("doc_bucket")
        else:
            blocks = self._rare(
                tokens, lambda records: pa.table(finder.document_blocks(records))
            )
        blocks = blocks.union(
            self._frequent(tokens).mapInArrow(pack_batches, blocks.schema)
        )
        return _group_by_bucket(blocks, "doc_bucket", finder.buckets)


def _group_by_bucket(df: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group ``df`` by ``bucket_col``, with each group in its own partition."""
    return df.repartitionById(num_buckets, bucket_col).groupBy(bucket_col)


def _unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    buffers = [
        RaggedArray.of_bytes(chunk).values
        for chunk in blocks["records"].chunks
        if len(chunk)
    ]
    return np.concatenate([np.zeros(0, np.uint8), *buffers]).view(dtype)


def _to_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(batch), dtype)
    for name in dtype.names:
        records[name] = batch[name].to_numpy()
    return records
