"""Test repeated-token detection against a pure-Python count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from welltally.llm.repeats import RepeatedTokenFinder
from welltally.llm.workspace import Workspace, ship_code

REPEATS = RepeatedTokenFinder(buckets=5, fields=("size",), least=("size",))


def test_aggregates_rare_and_frequent_tokens_across_tasks(spark):
    ship_code(spark)
    rng = np.random.default_rng(3)
    tokens = rng.zipf(1.3, 3000)
    positions = rng.permutation(3000)
    doc_ids, sizes = rng.integers(-20, 20, (2, 3000))
    records = REPEATS.records(tokens, doc_id=doc_ids, place=positions, size=sizes)
    batches = [
        batch
        for chunk in np.split(records, [0, 40, 1000])
        for batch in REPEATS.pack([chunk])
    ]
    with Workspace() as workspace:
        rows = REPEATS.find(
            spark.createDataFrame(pa.Table.from_batches(batches)), workspace
        ).collect()

    occurrences_by_token = defaultdict(list)
    for token, *occurrence in np.stack(
        [tokens, doc_ids, positions, sizes], axis=1
    ).tolist():
        occurrences_by_token[token].append(occurrence)
    assert sorted(map(tuple, rows)) == sorted(
        (
            token,
            doc_id,
            size,
            pos,
            len(group),
            *min(group)[:2],
            min(occurrence[2] for occurrence in group),
        )
        for token, group in occurrences_by_token.items()
        for doc_id, pos, size in group
        if len(group) > 1
    )


def test_hot_token_is_spread_evenly_across_buckets():
    records = REPEATS.records(np.full(5000, 7), doc_id=np.arange(5000), place=0, size=1)
    bucket_sizes = [
        len(block) for block in next(REPEATS.pack([records]))["records"].to_pylist()
    ]
    assert len(bucket_sizes) == REPEATS.buckets and max(bucket_sizes) < 1.3 * min(
        bucket_sizes
    )
