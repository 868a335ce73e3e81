"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalised to lowercase words separated by single spaces. The automaton
indexes every word n-gram of every benchmark item and scans each text in one pass, without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from starledger.llm.common.arrays import sizes_to_offsets, find_run_offsets
from starledger.llm.common.frames import Columns, with_computed_columns, columns_except
from starledger.llm.common.words import PUNCTUATION_TRANSLATION, SPACE, Words
from starledger.operators.joins import balanced_join
from starledger.operators.unions import union_by_name
from starledger.workspace import materialize

WINDOW_WORDS = 10
# The automaton needs about 500 bytes of worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1 << 19

_SPANS = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULTS = ("n_words", "hit_spans", "item_ids", "n_hit", "contaminated")

_MERGED_SPANS = f"""aggregate(
    sort_array(concat(hit_spans, coalesce(further_spans, array()))),
    CAST(array() AS {_SPANS}),
    (done, next) -> CASE
        WHEN size(done) = 0 OR next.first_word > element_at(done, -1).end_word THEN array_append(done, next)
        WHEN next.end_word <= element_at(done, -1).end_word THEN done
        ELSE array_append(
            slice(done, 1, size(done) - 1),
            struct(element_at(done, -1).first_word AS first_word, next.end_word AS end_word,
                   element_at(done, -1).start AS start, next.end AS end)
        )
    END
)"""


class BenchmarkPatterns(NamedTuple):
    """An automaton that emits pattern ids, plus each pattern's word count and benchmark item ids."""

    automaton: ahocorasick.Automaton
    lengths: np.ndarray
    items: list[set]


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words delimited by single spaces (one character per byte) and the offset of each space."""
    keep_mask = words.folded != SPACE
    keep_mask[0] = keep_mask[words.ends] = True
    return str(words.folded[keep_mask], "latin-1"), sizes_to_offsets(
        words.ends - words.starts + 1
    )


def _compile_patterns(items: pa.Table, window_words: int) -> BenchmarkPatterns:
    words = Words.of(items["text"], PUNCTUATION_TRANSLATION)
    text, space_offsets = _normalise_words(words)
    items_by_ngram = defaultdict(set)
    for item_id, first_word, end_word in zip(
        items["item_id"].to_pylist(), words.bounds, words.bounds[1:]
    ):
        if length := min(window_words, end_word - first_word):
            for start in range(first_word, end_word - length + 1):
                items_by_ngram[
                    text[space_offsets[start] : space_offsets[start + length] + 1]
                ].update({item_id} - {None})
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, ngram in enumerate(items_by_ngram):
        automaton.add_word(ngram, pattern_id)
    automaton.make_automaton()
    return BenchmarkPatterns(
        automaton,
        np.array([ngram.count(" ") - 1 for ngram in items_by_ngram], int),
        list(items_by_ngram.values()),
    )


def _scan_texts(patterns: BenchmarkPatterns, texts: pa.Array) -> Columns:
    """Return the word count, merged match spans and matching benchmark item ids for each text."""
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    text, space_offsets = _normalise_words(words)
    matches = patterns.automaton.iter(text) if patterns.items else ()
    end_offsets, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    ends = np.searchsorted(space_offsets, end_offsets)
    starts, rows = (
        ends - patterns.lengths[pattern_ids],
        np.searchsorted(words.bounds, ends) - 1,
    )
    within_text = starts >= words.bounds[rows]
    pattern_ids, starts, ends, rows = (
        pattern_ids[within_text],
        starts[within_text],
        ends[within_text],
        rows[within_text],
    )

    spans = [[]] * len(texts)
    item_ids = [[]] * len(texts)
    row_offsets = find_run_offsets(rows)
    for row_slice in map(slice, row_offsets, row_offsets[1:]):
        row = rows[row_slice.start]
        word_offset, word_count = (
            words.bounds[row],
            words.bounds[row + 1] - words.bounds[row],
        )
        start_counts, end_counts = (
            np.bincount(endpoints[row_slice] - word_offset, minlength=word_count + 1)
            for endpoints in (starts, ends)
        )
        span_starts, span_ends = (
            np.flatnonzero(
                np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
            )
            .reshape(-1, 2)
            .T
        )
        text_start = words.text_starts[row]
        char_offsets = sizes_to_offsets(
            (words.original[text_start : words.text_starts[row + 1]] & 0xC0) != 0x80
        )
        char_starts = char_offsets[words.starts[word_offset + span_starts] - text_start]
        char_ends = char_offsets[words.ends[word_offset + span_ends - 1] - text_start]
        spans[row] = list(
            zip(
                span_starts.tolist(),
                span_ends.tolist(),
                char_starts.tolist(),
                char_ends.tolist(),
            )
        )
        item_ids[row] = sorted(
            set().union(
                *[
                    patterns.items[pattern_id]
                    for pattern_id in np.unique(pattern_ids[row_slice])
                ]
            )
        )
    return np.diff(words.bounds), spans, item_ids


def _scan_documents(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    broadcast_patterns = docs.sparkSession.sparkContext.broadcast(
        tuple(_compile_patterns(items.toArrow(), window_words))
    )
    schema = f"n_words long, hit_spans {_SPANS}, item_ids array<{dict(items.dtypes)['item_id']}>"
    return with_computed_columns(
        docs,
        col("document.text"),
        lambda texts: _scan_texts(BenchmarkPatterns(*broadcast_patterns.value), texts),
        schema,
    )


def _merge_remaining_shard_matches(
    scanned_docs: DataFrame, docs: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Merge in matches from the remaining benchmark shards. Only matches are materialized, never document text."""
    digest = unhex(sha2("document.text", 256)).alias("digest")
    shard_matches = (
        _scan_documents(docs, shard, window_words).filter("size(hit_spans) > 0")
        for shard in shards
    )
    matches = union_by_name(
        [
            materialize(df.select(digest, "hit_spans", "item_ids").distinct())
            for df in shard_matches
        ]
    )
    matches_by_digest = matches.groupBy("digest").agg(
        flatten(collect_list("hit_spans")).alias("further_spans"),
        flatten(collect_list("item_ids")).alias("further_ids"),
    )
    item_ids = expr("sort_array(array_union(item_ids, coalesce(further_ids, array())))")
    joined = balanced_join(
        scanned_docs.select("*", digest),
        materialize(matches_by_digest),
        ["digest"],
        "left",
    )
    return joined.withColumns({"hit_spans": expr(_MERGED_SPANS), "item_ids": item_ids})


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    item_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Flag the spans of each `text` that match an n-gram from a benchmark item.

    `benchmark` needs `item_id` and the `item_columns`, such as a question and an answer. An n-gram is
    `window_words` consecutive words from one column, or the whole value if it is shorter. Words are split
    on non-alphanumeric ASCII characters, and A-Z is lowercased. The benchmark size is computed up front;
    if it exceeds `automaton_text_bytes`, it is matched one shard at a time, with the same result.

    Appends `n_words`, `hit_spans` (each run of matched words, as half-open ranges of word indices and of
    character offsets into the original text), sorted `item_ids`, `n_hit` and `contaminated`,
    replacing any existing columns with those names.

    Results depend only on each row's full text, so duplicate rows get the same result and other columns are
    passed through. Null text has no words in either input. Items with a null id still match but are omitted from
    `item_ids`, and duplicate items are listed once. An empty benchmark matches nothing; empty `docs` returns no rows.
    """
    items = (
        benchmark.select("item_id", explode(array(*item_columns)).alias("text"))
        .filter("text != ''")
        .distinct()
    )
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / automaton_text_bytes
        ),
    )
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    first_shard, *remaining_shards = [
        items.filter(shard_id == i) for i in range(num_shards)
    ]

    wrapped_docs = docs.select(
        struct(*columns_except(docs, *_RESULTS)).alias("document")
    )
    scanned_docs = _scan_documents(wrapped_docs, first_shard, window_words)
    if remaining_shards:
        scanned_docs = _merge_remaining_shard_matches(
            scanned_docs, wrapped_docs, remaining_shards, window_words
        )
    return scanned_docs.selectExpr(
        "document.*",
        "n_words",
        "hit_spans",
        "item_ids",
        "aggregate(hit_spans, 0L, (sum, span) -> sum + span.end_word - span.first_word) AS n_hit",
        "size(hit_spans) > 0 AS contaminated",
    )
