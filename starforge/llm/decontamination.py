"""Detect benchmark questions and answers in training text with an Aho-Corasick automaton."""

from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import merge_spans
from starforge.llm.columns import column, utf8, with_result_columns
from starforge.llm.texts import Words, make_translation_table, split_words, text_udf
from starforge.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
NORMALIZATION_TABLE = make_translation_table(
    bytes(c for c in range(128) if not chr(c).isalnum()), lower_case=True
)

CONTAMINATION_SCHEMA = """struct<
    n_words: bigint,
    n_hit: bigint,
    item_ids: array<string>,
    spans: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>
>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: float = 5,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Iterable[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that are covered by a benchmark n-gram.

    Matching lowercases A-Z and treats ASCII punctuation as whitespace. An n-gram is ``ngram_size``
    consecutive words from one of an item's texts, such as its question or answer; a shorter text
    is a single n-gram. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``spans``
    (half-open ranges of matched words, with character offsets into the original text) and
    ``contaminated`` (at least one word, and at least ``min_percent`` percent of words, matched).

    The n-grams are broadcast in one automaton, and the corpus is scanned once without a shuffle.
    An automaton uses about 50 times the memory of its n-grams, so each is limited to
    ``automaton_bytes`` of n-grams. Larger benchmarks take extra scans and give the same result.

    Null or empty text in either table has no words. Duplicate documents each produce a row, and
    duplicate items count once. Items with a null id still match but are omitted from ``item_ids``.
    An empty benchmark matches nothing.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    items_df = benchmark.select(
        column(item_col).cast("string"), F.explode(F.array(*map(utf8, item_text_cols)))
    )
    ngrams = _windows(items_df.toLocalIterator(), ngram_size)
    # Accumulate results between scans in "spans", a column that the output overwrites anyway.
    scanned_df = with_result_columns(
        docs, {"spans": F.lit(None).cast(CONTAMINATION_SCHEMA)}
    )
    for scan_idx, automaton in enumerate(_build_automata(ngrams, automaton_bytes)):
        scan = partial(_scan_texts, docs.sparkSession.sparkContext.broadcast(automaton))
        result = text_udf(scan, CONTAMINATION_SCHEMA)(utf8(text_col), "spans")
        scanned_df = with_result_columns(
            materialize(scanned_df) if scan_idx else scanned_df, {"spans": result}
        )

    result = {
        name: F.col("spans")[name] for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    is_contaminated = (result["n_hit"] > 0) & (
        100 * result["n_hit"] >= min_percent * result["n_words"]
    )
    return with_result_columns(scanned_df, {**result, "contaminated": is_contaminated})


def _windows(
    items: Iterable[tuple], ngram_size: int
) -> Iterator[tuple[str, str | None]]:
    """Yield (n-gram, item id) pairs. N-grams are space-padded so they only match whole words."""
    for item_id, text in items:
        words = bytes(text).translate(NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            yield b" ".join([b"", *words[start : start + ngram_size], b""]).decode(
                "latin-1"
            ), item_id


def _build_automata(
    ngrams: Iterable[tuple], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    item_ids_by_pattern, used_bytes = {}, 0
    for pattern, item_id in ngrams:
        if used_bytes >= max_bytes:
            yield _build_automaton(item_ids_by_pattern)
            item_ids_by_pattern, used_bytes = {}, 0
        if item_id not in item_ids_by_pattern.setdefault(pattern, set()):
            item_ids_by_pattern[pattern].add(item_id)
            used_bytes += len(pattern)
    yield _build_automaton(item_ids_by_pattern)


def _build_automaton(item_ids_by_pattern: dict[str, set]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(
    shared: Broadcast, texts: list[bytes], earlier: list[dict | None]
) -> Iterator[dict]:
    automaton = shared.value
    words = split_words(texts, NORMALIZATION_TABLE)
    # Prepend a space so that words.starts[i] points to the space before word i.
    batch_text = (b" " + words.data).decode("latin-1")
    for text, result, doc_start, doc_end in zip(
        texts, earlier, words.bounds, words.bounds[1:]
    ):
        result = result or {
            "n_words": doc_end - doc_start,
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
        }
        doc_text = batch_text[words.starts[doc_start] : words.starts[doc_end] + 1]
        if matches := list(automaton.iter(doc_text)) if len(automaton) else []:
            end_offsets, payloads = zip(*matches)
            ngram_sizes, item_id_sets = zip(*payloads)
            ends = (
                np.searchsorted(
                    words.starts, words.starts[doc_start] + np.array(end_offsets)
                )
                - doc_start
            )
            starts, ends = merge_spans(
                np.array(
                    [
                        *(ends - ngram_sizes),
                        *(span["first_word"] for span in result["spans"]),
                    ]
                ),
                np.array([*ends, *(span["end_word"] for span in result["spans"])]),
            )
            char_offsets = _to_original_offsets(
                text, words, doc_start + starts, doc_start + ends - 1
            )
            result["n_hit"] = (ends - starts).sum()
            result["item_ids"] = sorted(
                set(result["item_ids"]).union(*set(item_id_sets))
            )
            result["spans"] = [
                dict(zip(("first_word", "end_word", "start", "end"), span))
                for span in zip(starts, ends, *char_offsets)
            ]
        yield result


def _to_original_offsets(
    text: bytes, words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> list:
    """Convert word spans to start and end character offsets in the original text."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    last_word_lengths = words.starts[last_words + 1] - words.starts[last_words] - 1
    byte_offsets = (
        words.origins[first_words],
        words.origins[last_words] + last_word_lengths,
    )
    return [
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    ]
