"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li et al., "LES3: learning-based exact set similarity search" (2021). A token is the 64-bit
hash of a shingle, and two sets are linked if their similarity reaches the threshold.

1. Deduplicate identical sets. Prune sets with too many unique tokens to reach the threshold; they
   can only match their exact duplicates.
2. Partition the rest into bounded groups of similar sets, each stored with its token union.
3. Build the token-group matrix, an inverted index from tokens to groups. Two linked sets share one
   of their rarest tokens (prefix filtering), so only those entries are joined to find candidate
   group pairs.
4. Verify each candidate pair. A query's overlap with the other group's union is an upper bound on
   its overlap with every member, so members are compared only if that bound reaches the threshold.

Linked pairs are never materialized: each group pair yields link counts and a spanning forest.
Computing only the components is cheaper still. Each group is first compared with one hub per token,
which connects a near-duplicate cluster of any size in linear work. After that, only groups that are
still disconnected are compared.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from welltally.llm.arrays import RaggedArray, run_start_mask, slice_batches
from welltally.llm.components import connected_components
from welltally.llm.corpus import (
    MIN_SIMILARITY,
    SHINGLE_WORDS,
    select_document_texts,
    deduplicate_by_id,
    read_table,
)
from welltally.llm.shingles import shingle_hashes
from welltally.llm.token_groups import (
    MAX_MEMBERS,
    GroupMember,
    TokenGroup,
    split_into_bounded_groups,
    min_component_labels,
    prefix_entries,
)
from welltally.llm.workspace import Workspace, materialize_result, ship_code

# Number of tokens or link counts a task buffers before flushing.
MAX_BUFFERED_VALUES = 500_000
# An edge between two sets, each identified by its smallest doc_id. `linked` counts documents
# linked to `node`.
LINK_TYPE = pa.struct(dict.fromkeys(("node", "other", "linked"), pa.int64()))
ENTRY_FIELDS = ("token", "node", "size", "room")
GROUP_SCHEMA = pa.schema(
    {"group_id": pa.int64(), "members": pa.list_(LINK_TYPE), "group": pa.binary()}
    | dict.fromkeys(ENTRY_FIELDS, pa.list_(pa.int64()))
)


def jaccard_components(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    group_size: int = MAX_MEMBERS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets reach the Jaccard ``threshold``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and, with ``count_links``, ``n_links`` (the number of other documents
    it matches). Counting compares every pair of groups in a cluster, so disable it if one text may
    have millions of variants.

    Matching is case-insensitive for A to Z. A text shorter than ``width`` words is a single
    shingle; a text that is null or has no words matches nothing. Rows with a null id are dropped,
    duplicate ids keep their greatest text, and other columns are ignored. ``group_size`` affects
    performance only, never the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    ship_code(docs.sparkSession)
    texts = select_document_texts(docs)
    with Workspace() as workspace:
        doc_digests, sets = _deduplicate_sets(texts, min_jaccard, width, workspace)
        members = _collect_shared_tokens(
            texts, sets.where("may_link"), min_jaccard, width, workspace
        )
        groups = workspace.store(
            _partition_into_groups(members, min_jaccard, group_size)
        )
        index = _build_inverted_index(groups, workspace)
        intra_links = groups.select(F.inline("members"))
        if count_links:
            inter_links = _open_groups(
                groups,
                _find_candidate_group_pairs(index, index),
                min_jaccard,
                workspace,
            )
            roots = connected_components(inter_links, workspace)
        else:
            inter_links, roots = intra_links.limit(0), _connect_groups(
                groups, index, min_jaccard, workspace
            )

        link_counts = (
            intra_links.union(inter_links)
            .groupBy("node")
            .agg(F.sum("linked").alias("linked"))
        )
        set_components = workspace.store(
            sets.withColumnRenamed("doc_id", "node")
            .join(intra_links.drop("linked"), "node", "left")
            .join(link_counts, "node", "left")
            .selectExpr(
                "digest",
                "coalesce(other, node) AS node",
                "coalesce(linked, copies) AS n",
            )
            .join(roots, "node", "left")
        )
        result = doc_digests.join(set_components, "digest", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, node, doc_id) AS component_id",
            "coalesce(n - 1, 0) AS n_links",
        )
        return materialize_result(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_components` cluster, with all columns."""
    components = jaccard_components(docs, threshold, count_links=False)
    unique_docs = deduplicate_by_id(docs)
    root_ids = components.where("doc_id = component_id").select("doc_id")
    return unique_docs.join(
        root_ids.hint("shuffle_hash"),
        unique_docs["doc_id"] == root_ids["doc_id"],
        "semi",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and near-duplicate count (5-word shingles, threshold 0.75)."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def _meets_threshold(overlap: Column, min_jaccard: Fraction) -> Column:
    return (
        overlap.cast("long") * min_jaccard.denominator
        >= F.col("size") * min_jaccard.numerator
    )


def _build_token_sets(texts: pa.Array, width: int) -> RaggedArray:
    shingles = shingle_hashes(texts, width)
    for row in shingles.rows():
        row.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return RaggedArray(shingles.values.view(np.int64), shingles.offsets).filter(
        distinct_mask
    )


def _deduplicate_sets(
    texts: DataFrame, min_jaccard: Fraction, width: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and digest, and the distinct sets with a ``may_link`` flag.

    A set cannot link if more than ``1 - min_jaccard`` of its tokens occur nowhere else. Counting
    the tokens in a somewhat larger fraction of the hash range is enough to prove that for most sets.
    """
    probe_fraction = min(1, (1 - min_jaccard) * Fraction(3, 2))
    max_probe_hash = int(probe_fraction * (2**64 - 1)) - 2**63

    def summarize_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_sets = _build_token_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": token_sets.lengths,
                    "digest": [
                        hashlib.sha256(row).digest()[:16] for row in token_sets.rows()
                    ],
                    "probes": token_sets.filter(
                        token_sets.values <= max_probe_hash
                    ).to_lists(),
                }
            )

    schema = "doc_id long, size long, digest binary, probes array<long>"
    summaries = workspace.store(texts.mapInArrow(summarize_sets, schema))
    unique_token_counts = (
        summaries.select("doc_id", F.explode("probes").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    doc_digests = workspace.store(summaries.drop("probes"))
    sets = workspace.store(
        doc_digests.where("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .join(unique_token_counts, "doc_id", "left")
        .withColumn(
            "may_link",
            _meets_threshold(
                F.col("size") - F.coalesce("private", F.lit(0)), min_jaccard
            ),
        )
    )
    workspace.release(summaries)
    return doc_digests, sets


def _collect_shared_tokens(
    texts: DataFrame,
    sets: DataFrame,
    min_jaccard: Fraction,
    width: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the sets that share enough tokens, with those ``tokens`` sorted from rare to common.

    The prefixes of two linked sets always overlap. ``likeness`` is the minimum hash among the most
    frequent tokens in the prefix, and is the same for most near-duplicates of a text.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = _build_token_sets(batch["text"], width).to_lists()
            yield pa.record_batch({"doc_id": batch["doc_id"], "tokens": tokens})

    candidate_texts = texts.join(
        sets.select("doc_id").hint("shuffle_hash"), "doc_id", "semi"
    )
    tokenized = workspace.store(
        candidate_texts.mapInArrow(tokenize, "doc_id long, tokens array<long>")
    )
    doc_tokens = tokenized.select("doc_id", F.explode("tokens").alias("token"))
    frequency_levels = workspace.store(
        doc_tokens.groupBy("token")
        .count()
        .where("count > 1")
        .select("token", F.floor(F.log2("count") / 2).cast("byte").alias("level"))
    )
    ranked_tokens = F.sort_array(F.collect_list(F.struct("level", "token"))).alias(
        "ranked"
    )
    min_overlap = F.expr(
        f"(size * {min_jaccard.numerator} - 1) div {min_jaccard.denominator} + 1"
    )
    max_prefix_level = F.col("ranked")[F.size("ranked") - min_overlap]["level"]
    members = workspace.store(
        doc_tokens.join(frequency_levels.hint("shuffle_hash"), "token")
        .groupBy("doc_id")
        .agg(ranked_tokens)
        .join(sets.select("doc_id", "copies", "size").hint("shuffle_hash"), "doc_id")
        .where(_meets_threshold(F.size("ranked"), min_jaccard))
        .withColumn("tokens", F.col("ranked.token"))
        .withColumn(
            "likeness",
            F.col("tokens")[F.array_position("ranked.level", max_prefix_level) - 1],
        )
        .drop("ranked")
    )
    workspace.release(tokenized, frequency_levels)
    return members


def _partition_into_groups(
    members: DataFrame, min_jaccard: Fraction, group_size: int
) -> DataFrame:
    """Return one row per group, including its intra-group links.

    Range partitioning spreads a very large cluster over many tasks to avoid skew.
    """

    def build_group_row(
        group: TokenGroup, group_members: Sequence[GroupMember]
    ) -> dict:
        links = group.links_to(group, min_jaccard)
        np.fill_diagonal(links, True)
        roots, _ = min_component_labels(links, group.doc_ids, group.doc_ids)
        intra_links = zip(
            group.doc_ids.tolist(), roots.tolist(), (links @ group.copies).tolist()
        )
        return {
            "group_id": int(group.doc_ids[0]),
            "members": list(intra_links),
            "group": group._replace(roots=roots).to_bytes(),
            **prefix_entries(group_members, roots, min_jaccard),
        }

    def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_tokens = [], 0
        for bucket in _group_by_min_hash(batches, group_size):
            rows += [
                build_group_row(*group) for group in split_into_bounded_groups(bucket)
            ]
            buffered_tokens += sum(len(member.tokens) for member in bucket)
            if buffered_tokens >= MAX_BUFFERED_VALUES:
                yield pa.RecordBatch.from_pylist(rows, GROUP_SCHEMA)
                rows, buffered_tokens = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, GROUP_SCHEMA)

    sort_keys = ("likeness", "size", "doc_id")
    partitioned = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return partitioned.mapInArrow(build_groups, from_arrow_schema(GROUP_SCHEMA))


def _group_by_min_hash(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[GroupMember]]:
    bucket = []
    current_hash = None
    buffered_tokens = 0
    for batch in batches:
        columns = (
            (
                RaggedArray.of_lists(batch[name]).rows()
                if name == "tokens"
                else batch[name].to_pylist()
            )
            for name in GroupMember._fields
        )
        for min_hash, member in zip(
            batch["likeness"].to_pylist(), map(GroupMember, *columns)
        ):
            if bucket and (
                min_hash != current_hash
                or len(bucket) == size
                or buffered_tokens >= MAX_BUFFERED_VALUES
            ):
                yield bucket
                bucket, buffered_tokens = [], 0
            bucket.append(member)
            current_hash = min_hash
            buffered_tokens = buffered_tokens + len(member.tokens)
    if bucket:
        yield bucket


def _build_inverted_index(groups: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the prefix entries whose token occurs in several groups and that pass the size filter.

    An entry passes if its ``room`` is at least the size of the smallest set indexed under its token.
    """
    entries = groups.select("group_id", F.inline(F.arrays_zip(*ENTRY_FIELDS)))
    spans_groups = F.expr("min(group_id) < max(group_id)").alias("spread")
    shared_tokens = (
        entries.groupBy("token")
        .agg(F.min("size").alias("smallest"), spans_groups)
        .where("spread")
    )
    shared_entries = entries.join(
        workspace.store(shared_tokens.drop("spread")), "token"
    )
    return workspace.store(shared_entries.where("room >= smallest").drop("smallest"))


def _find_candidate_group_pairs(
    probe_entries: DataFrame, index: DataFrame
) -> DataFrame:
    """Return group pairs where a probe entry matches a size-compatible entry of another ``node``."""

    def aggregate_by_group(entries: DataFrame) -> DataFrame:
        return entries.groupBy("token", "group_id").agg(
            F.expr("CASE WHEN min(node) = max(node) THEN min(node) END AS only_node"),
            F.min("size").alias("size"),
            F.max("room").alias("room"),
        )

    return (
        aggregate_by_group(probe_entries)
        .alias("a")
        .join(aggregate_by_group(index).alias("b"), "token")
        .where("a.group_id != b.group_id AND (a.only_node = b.only_node) IS NOT TRUE")
        .where("a.size <= b.room AND b.size <= a.room")
        .selectExpr("least(a.group_id, b.group_id)", "greatest(a.group_id, b.group_id)")
    )


def _connect_groups(
    groups: DataFrame, index: DataFrame, min_jaccard: Fraction, workspace: Workspace
) -> DataFrame:
    """Compute connected components of the group roots, skipping pairs known to be connected.

    A token's hub is the entry with the largest ``room``, which in a cluster is the least edited
    text. Any link missed by the hub pass has an endpoint outside the component of its token's hub.
    """
    best_entry = F.max(F.struct("room", F.col("group_id").alias("hub"), "node")).alias(
        "best"
    )
    hubs = workspace.store(
        index.groupBy("token").agg(best_entry).select("token", "best.hub", "best.node")
    )
    spokes = index.join(hubs.drop("node"), "token").where("group_id != hub")
    hub_links = _open_groups(
        groups, spokes.select("group_id", "hub"), min_jaccard, workspace
    )
    roots = connected_components(hub_links, workspace)

    def map_nodes_to_roots(df: DataFrame) -> DataFrame:
        relabeled = df.join(roots, "node", "left").withColumn(
            "node", F.coalesce("root", "node")
        )
        return relabeled.drop("root")

    index = workspace.store(map_nodes_to_roots(index))
    disconnected = index.join(map_nodes_to_roots(hubs), ["token", "node"], "anti")
    remaining_links = _open_groups(
        groups, _find_candidate_group_pairs(disconnected, index), min_jaccard, workspace
    )
    return connected_components(
        remaining_links.select("node", "other").union(roots), workspace
    )


def _open_groups(
    groups: DataFrame, pairs: DataFrame, min_jaccard: Fraction, workspace: Workspace
) -> DataFrame:
    """Verify candidate group pairs and return their links.

    Each row is an edge from ``node`` to ``other`` or an increment to the node's ``linked`` count.
    """

    def to_record_batch(link_counts: Counter) -> pa.RecordBatch:
        node, other = np.array(list(link_counts), np.int64).reshape(-1, 2).T
        linked = np.fromiter(link_counts.values(), np.int64)
        return pa.record_batch({"node": node, "other": other, "linked": linked})

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts: Counter = Counter()
        for batch in batches:
            for pair in zip(batch["query"].to_pylist(), batch["target"].to_pylist()):
                _record_links(
                    *map(TokenGroup.from_bytes, pair), min_jaccard, link_counts
                )
            if len(link_counts) >= MAX_BUFFERED_VALUES:
                yield to_record_batch(link_counts)
                link_counts.clear()
        yield to_record_batch(link_counts)

    pairs = workspace.store(pairs.toDF("query_id", "target_id").distinct())
    for side in ("query", "target"):
        serialized_groups = groups.select(
            F.col("group_id").alias(f"{side}_id"), F.col("group").alias(side)
        )
        pairs = pairs.join(serialized_groups, f"{side}_id")
    schema = "node long, other long, linked long"
    return workspace.store(
        pairs.select("query", "target").mapInArrow(verify_pairs, schema)
    )


def _record_links(
    query: TokenGroup, target: TokenGroup, min_jaccard: Fraction, link_counts: Counter
) -> None:
    links = query.links_to(target, min_jaccard)
    if not links.any():
        return
    counts_by_side = links @ target.copies, query.copies @ links
    labels_by_side = min_component_labels(links, query.roots, target.roots)
    for group, counts, labels in zip((query, target), counts_by_side, labels_by_side):
        nodes = group.doc_ids[counts > 0].tolist()
        link_counts.update(dict(zip(zip(nodes, nodes), counts[counts > 0].tolist())))
        link_counts.update(dict.fromkeys(zip(group.roots.tolist(), labels.tolist()), 0))
