"""Detect benchmark contamination in documents using approximate substring matching.

An item with a budget of ``k`` edits is split into ``k + 1`` pieces, so any match must contain at
least one piece exactly. An Aho-Corasick automaton finds the pieces of all items in one pass over a
text. Only the windows around its hits are verified, with Myers's bit-parallel edit distance (1999).

Documents are never shuffled for the search. The benchmark is broadcast in shards of bounded size,
and each shard costs one scan of the documents.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, md5, struct, xxhash64

from plantdesk.llm.blocks import map_blocks, per_text
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.workspace import materialise

# Number of adjacent pieces checked together to prefilter a hit before it is verified.
_PIECES_PER_GROUP = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 10,
    min_characters: int = 20,
    shard_characters: int = 2_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, item_id, edit_distance, error_budget)`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Both sides are lowercased and their
    whitespace is collapsed. An item matches if a substring of the document is within the error
    budget, ``error_percent`` of the item's length rounded down. The minimum distance is reported.

    Null and empty items are ignored, as are those under ``min_characters``, which would match by
    chance. Null and empty documents never match. Different items with the same text are each
    reported. Benchmark rows are deduplicated, but documents are not. Null ids are passed through.
    """
    if not 0 <= error_percent < 50:
        raise ValueError("error_percent must be from 0 to 49")
    normalised_text = per_text(
        "text", lambda texts: pa.array(_normalise_texts(texts), pa.string()), "string"
    )
    items = materialise(
        benchmark.select("item_id", normalised_text.alias("text"))
        .distinct()
        .withColumn("_digest", md5("text")),
        "benchmark",
    ).where(length("text") >= max(min_characters, 1))

    texts = docs.select(col(key).alias("_key"), col(text).alias("text"))
    shard_matches = (
        _search_shard(texts, shard, error_percent)
        for shard in _iter_shards(items, shard_characters)
    )
    matches = materialise(reduce(DataFrame.unionByName, shard_matches), "contamination")
    return lookup_join(
        matches, items.select("_digest", "item_id"), "_digest", "inner"
    ).select(col("_key").alias(key), "item_id", "edit_distance", "error_budget")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    **match_options,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds an item, preserving all columns.

    Each row is evaluated on its own text, even if its key is null or duplicated.
    """
    row_key = struct(docs[key].alias("key"), xxhash64(docs[text]).alias("text"))
    texts = docs.select(row_key.alias("row"), docs[text].alias("text"))
    matches = find_contamination(texts, benchmark, key="row", **match_options)
    contaminated = materialise(matches.select("row").distinct(), "contaminated")
    return docs.join(contaminated, row_key == contaminated["row"], "left_anti")


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each bit represents one row of the edit matrix. For the current column, ``vp``/``vn`` mark the
    positive/negative vertical deltas, ``hp``/``hn`` the horizontal ones, and ``d0`` the zero
    diagonal deltas. Python integers have arbitrary precision, so pattern length is not limited.
    """
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vp, vn = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_or_vn = char_masks.get(char, 0) | vn
        d0 = ((match_or_vn & vp) + vp ^ vp) | match_or_vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & last_row_mask:
            distance += 1
        elif hn & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(d0 | hp)) & all_rows_mask
        vn = hp & d0 & all_rows_mask
    return min_distance


def _normalise_texts(texts: pa.Array) -> list[str]:
    return [" ".join(text.lower().split()) for text in texts.to_pylist()]


def _iter_shards(items: DataFrame, shard_characters: int) -> Iterator[dict[str, str]]:
    """Yield size-bounded shards of distinct item texts, keyed by digest. The last may be empty."""
    shard, char_count = {}, 0
    for digest, text in items.select("_digest", "text").distinct().toLocalIterator():
        if shard and char_count + len(text) > shard_characters:
            yield shard
            shard, char_count = {}, 0
        shard[digest] = text
        char_count += len(text)
    yield shard


def _search_shard(
    texts: DataFrame, shard: dict[str, str], error_percent: int
) -> DataFrame:
    items = [(item, len(item) * error_percent // 100) for item in shard.values()]
    shard_broadcast = texts.sparkSession.sparkContext.broadcast(
        (list(shard), items, _build_piece_index(items))
    )

    def search_block(block: pa.RecordBatch) -> pa.RecordBatch:
        digests, items, automaton = shard_broadcast.value
        matches = [
            (row_index, digests[item_index], distance, items[item_index][1])
            for row_index, text in enumerate(
                _normalise_texts(block["text"]) if items else []
            )
            for item_index, distance in _find_matches(text, items, automaton)
        ]
        row_indices, matched_digests, distances, budgets = (
            zip(*matches) if matches else [()] * 4
        )
        return pa.record_batch(
            {
                "_key": block["_key"].take(pa.array(row_indices, pa.int64())),
                "_digest": pa.array(matched_digests, pa.string()),
                "edit_distance": pa.array(distances, pa.int32()),
                "error_budget": pa.array(budgets, pa.int32()),
            }
        )

    key_type = texts.schema["_key"].dataType.simpleString()
    schema = f"_key {key_type}, _digest string, edit_distance int, error_budget int"
    return map_blocks(texts, search_block, schema)


def _build_piece_index(items: list[tuple[str, int]]) -> ahocorasick.Automaton:
    """Build an automaton mapping each piece to postings of (item index, end offset, prefilters).

    The pigeonhole principle also applies to groups of pieces: some group has fewer edits than
    pieces. One of its pieces then matches exactly, as do at least 50% of the other pieces' halves.
    Those halves are the prefilters, each stored with its search window relative to the hit's end.
    """
    postings_by_piece = defaultdict(list)
    for item_index, (item, budget) in enumerate(items):
        boundaries = [len(item) * i // (budget + 1) for i in range(budget + 2)]
        for piece in range(0, budget + 1, _PIECES_PER_GROUP):
            group = list(pairwise(boundaries[piece : piece + _PIECES_PER_GROUP + 1]))
            max_shift = len(group) - 1
            for start, end in group:
                prefilters = tuple(
                    (item[left:right], left - end - max_shift, right - end + max_shift)
                    for other_start, other_end in group
                    if other_start != start
                    for left, right in pairwise(
                        (other_start, (other_start + other_end) // 2, other_end)
                    )
                )
                postings_by_piece[item[start:end]].append((item_index, end, prefilters))
    automaton = ahocorasick.Automaton()
    for piece, postings in postings_by_piece.items():
        automaton.add_word(piece, postings)
    automaton.make_automaton()
    return automaton


def _find_matches(
    text: str, items: list[tuple[str, int]], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int]]:
    """Yield the index and edit distance of each item found in the text."""
    candidate_starts = defaultdict(set)
    for last_index, postings in automaton.iter(text):
        hit_end = last_index + 1
        for item_index, piece_end, prefilters in postings:
            allowed_misses = len(prefilters) // 2
            for half_piece, window_start, window_end in prefilters:
                if (
                    text.find(
                        half_piece,
                        max(hit_end + window_start, 0),
                        max(hit_end + window_end, 0),
                    )
                    < 0
                    and half_piece
                ):
                    allowed_misses -= 1
                    if allowed_misses < 0:
                        break
            else:
                candidate_starts[item_index].add(hit_end - piece_end)
    for item_index, starts in candidate_starts.items():
        item, budget = items[item_index]
        windows = _merge_intervals(
            (start - budget, start + len(item) + budget) for start in starts
        )
        distance = min(
            substring_edit_distance(item, text[max(start, 0) : end])
            for start, end in windows
        )
        if distance <= budget:
            yield item_index, distance


def _merge_intervals(intervals: Iterator[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping intervals of equal length, so that no character is verified twice."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
