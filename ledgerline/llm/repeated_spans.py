"""Remove long duplicate substrings from a corpus using a sharded suffix array.

A suffix's window is its first ``length`` bytes, and its anchor is the minimum n-gram hash in that window
(a minimizer). Equal windows have equal anchors, so suffixes can be partitioned by anchor and each shard
sorted and scanned independently without missing a match.

1. Deduplicate texts and count anchors. A suffix whose anchor occurs once cannot have a match and is
   filtered out, so only the passages around shared anchors are shuffled.
2. Group consecutive suffixes with the same anchor into segments, and deduplicate the segments.
3. Repeatedly split anchors that exceed the shard size using longer n-grams. In the limit an n-gram is
   the whole window, so neither duplicate groups nor common passages can overload a task.
4. Sort each shard with the difference-cover algorithm in ``build_suffix_array`` and compare adjacent
   suffixes byte by byte. N-gram hashes are used only for partitioning, never to test equality.
5. Emit the unique windows from each shard and treat all other candidates as repeated. This avoids
   joining results back to every occurrence of a common segment.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    struct,
)

from ledgerline.llm.hashing import (
    find_equal_runs,
    ngram_hashes,
    find_true_runs,
    sliding_argmin,
)
from ledgerline.llm.rows import (
    deduplicate_texts,
    join_materialized,
    named,
    checkpoint_with_cleanup,
    text_bytes,
    text_digest,
    with_lookup,
    with_texts,
)
from ledgerline.llm.suffix_array import MAX_SYMBOLS, find_repeated_windows
from ledgerline.llm.tasks import apply_batched_udf, slice_batches
from ledgerline.operators.skew import join_lookup, join_salted

_CHUNK_BYTES = 1 << 20
_WIDTH_REDUCTION = 6
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_spans(
    documents: DataFrame,
    length: int = 200,
    shard_bytes: int = 1 << 18,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove repeated substrings, adding ``removed_spans`` and ``kept_bytes`` columns.

    Texts are read as UTF-8. A byte is removed if it belongs to a substring of ``length`` bytes that also
    occurs elsewhere in the same text or another, including overlaps. All occurrences are removed, so
    duplicate rows lose their entire text. ``removed_spans`` holds the maximal half-open byte ranges.
    A span boundary can split a character; use ``make_valid_utf8`` to convert ``kept_bytes`` back to text.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. ``shard_bytes`` is
    the approximate number of bytes a task sorts at once and does not affect the result.
    """
    if not 1 <= length <= shard_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(f"need 1 <= length <= shard_bytes <= {MAX_SYMBOLS // 4}")
    width = length - length // 4
    anchors = apply_batched_udf(
        partial(_anchor_occurrences, length, width), "array<long>", text_bytes(text)
    )
    summaries = checkpoint_with_cleanup(
        documents.select(named(id), text_digest(text), anchors).toDF(
            "id", "digest", "summary"
        )
    )
    texts = deduplicate_texts(summaries.filter(F.size("summary") > 0))

    passages = checkpoint_with_cleanup(
        _find_candidate_passages(texts, documents, length, width, id, text)
    )
    shards = (
        _build_segments(passages, length, width, shard_bytes)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    unique_windows = shards.mapInArrow(
        partial(_find_unique_windows, length, shard_bytes),
        "node long, start long, end long",
    )
    candidates = passages.select(
        "node", "start", (col("start") + F.length("bytes") - length + 1).alias("end")
    )
    flagged_ranges = candidates.withColumn("repeats", lit(True)).union(
        unique_windows.withColumn("repeats", lit(False))
    )
    ranges_by_node = flagged_ranges.groupBy("node").agg(
        collect_list(struct("repeats", "start", "end")).alias("marks")
    )

    findings = texts.join(ranges_by_node, "node", "left").filter(
        (col("copies") > 1) | col("marks").isNotNull()
    )
    findings = findings.select("digest", struct("copies", "marks"))

    def remove_spans(finding: Column) -> Column:
        result_schema = f"removed_spans {_SPANS_TYPE}, kept_bytes binary"
        return apply_batched_udf(
            partial(_strip_repeats, length), result_schema, text_bytes(text), finding
        )

    join_keys = summaries.select(col("digest").alias("key"))
    return with_lookup(
        documents,
        text_digest(text),
        findings,
        remove_spans,
        partial(join_salted, like=join_keys),
    )


def _anchor_runs(
    text: bytes, length: int, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(anchors, starts, ends)`` for runs of windows, each of ``width`` n-grams, that share a minimizer."""
    for offset in range(0, len(text) - length + 1, _CHUNK_BYTES):
        chunk = np.frombuffer(text, np.uint8)[
            offset : offset + _CHUNK_BYTES + length - 1
        ]
        hashes = ngram_hashes(chunk, length - width + 1)
        min_positions = sliding_argmin(hashes, width)
        starts, ends = find_equal_runs(min_positions)
        yield hashes[min_positions[starts]].view(
            np.int64
        ), starts + offset, ends + offset


def _anchor_occurrences(length: int, width: int, text: bytes) -> np.ndarray:
    """Return a text's anchors, keeping at most two occurrences of each."""
    anchor_chunks = (anchors for anchors, _, _ in _anchor_runs(text, length, width))
    anchors = np.sort(np.concatenate([np.empty(0, np.int64), *anchor_chunks]))
    return np.concatenate([anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]])


def _find_candidate_passages(
    texts: DataFrame, documents: DataFrame, length: int, width: int, id: str, text: str
) -> DataFrame:
    """Return ``(node, start, bytes)`` for each maximal run of windows whose anchors occur more than once."""
    occurrences = texts.select("node", explode("summary").alias("anchor"))
    shared_anchors = (
        occurrences.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    anchors_by_node = (
        join_materialized(occurrences, shared_anchors, ["anchor"])
        .groupBy("node")
        .agg(collect_set("anchor").alias("shared"))
    )
    candidates = checkpoint_with_cleanup(
        texts.select("node", "id", "digest").join(anchors_by_node, "node")
    )

    def extract_passages(
        text: bytes, shared_anchors: list[int]
    ) -> list[tuple[int, bytes]]:
        is_candidate = [
            np.repeat(np.isin(anchors, shared_anchors), ends - starts)
            for anchors, starts, ends in _anchor_runs(text, length, width)
        ]
        return [
            (start, text[start : min(start + _CHUNK_BYTES, run_end) + length - 1])
            for run_start, run_end in find_true_runs(np.concatenate(is_candidate))
            for start in range(run_start, run_end, _CHUNK_BYTES)
        ]

    passages_col = apply_batched_udf(
        extract_passages, "array<struct<start: long, bytes: binary>>", "text", "shared"
    )
    return with_texts(candidates, documents, id, text).select(
        "node", inline(passages_col)
    )


def _build_segments(
    passages: DataFrame, length: int, width: int, shard_bytes: int
) -> DataFrame:
    """Return distinct ``(anchor, bytes, copies, node, start)`` rows, with at most one shard of data per anchor.

    ``node`` and ``start`` identify a segment's location only when ``copies`` is 1.
    """
    pending = passages.withColumn("copies", lit(1))
    completed = []
    while True:
        segments = checkpoint_with_cleanup(_distinct_segments(pending, length, width))
        anchor_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        hot_anchors = checkpoint_with_cleanup(
            anchor_sizes.filter((col("size") > shard_bytes) & lit(width > 1)).select(
                "anchor"
            )
        )
        if hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, segments)
        completed.append(join_lookup(segments, hot_anchors, ["anchor"], "left_anti"))
        pending = join_lookup(segments, hot_anchors, ["anchor"], "left_semi")
        width = max(width // _WIDTH_REDUCTION, 1)


def _distinct_segments(passages: DataFrame, length: int, width: int) -> DataFrame:
    def extract_segments(passage: bytes) -> list[tuple]:
        segment_metadata = {}
        for runs in _anchor_runs(passage, length, width):
            for anchor, start, end in zip(*(column.tolist() for column in runs)):
                segment_metadata.setdefault(
                    passage[start : end + length - 1], [anchor, start, 0]
                )[-1] += 1
        return [(segment, *metadata) for segment, metadata in segment_metadata.items()]

    segments_col = apply_batched_udf(
        extract_segments,
        "array<struct<bytes: binary, anchor: long, offset: long, times: long>>",
        "bytes",
    )
    return (
        passages.select("node", "start", "copies", inline(segments_col))
        .groupBy("anchor", "bytes")
        .agg(
            F.sum(col("copies") * col("times")).alias("copies"),
            F.min("node").alias("node"),
            F.min(col("start") + col("offset")).alias("start"),
        )
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple]]:
    """Group segments sorted by anchor into shards, flushing a full shard at the next anchor boundary."""
    shard, size, last_anchor = [], 0, None
    for batch in slice_batches(batches):
        columns = (
            batch[name].to_pylist()
            for name in ("anchor", "bytes", "copies", "node", "start")
        )
        for anchor, segment, *metadata in zip(*columns):
            if size >= shard_bytes and anchor != last_anchor:
                yield shard
                shard, size = [], 0
            shard.append((segment, *metadata))
            size, last_anchor = size + len(segment), anchor
    if shard:
        yield shard


def _find_unique_windows(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        repeat_masks = find_repeated_windows([segment for segment, *_ in shard], length)
        unique_ranges = [
            (node, offset + start, offset + end)
            for (_, copies, node, offset), is_repeated in zip(shard, repeat_masks)
            if copies == 1
            for start, end in find_true_runs(~is_repeated)
        ]
        yield pa.record_batch(
            list(np.array(unique_ranges, np.int64).reshape(-1, 3).T),
            ["node", "start", "end"],
        )


def _strip_repeats(
    length: int, text: bytes, finding: dict | None
) -> tuple[list[tuple[int, int]], bytes]:
    if finding is None:
        return [], text
    if finding["copies"] > 1:
        return [(0, len(text))], b""
    is_repeated, is_removed = np.zeros((2, len(text)), bool)
    for span in sorted(finding["marks"], key=lambda span: not span["repeats"]):
        is_repeated[span["start"] : span["end"]] = span["repeats"]
    for start, end in find_true_runs(is_repeated):
        is_removed[start : end + length - 1] = True
    return (
        find_true_runs(is_removed),
        np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
    )
