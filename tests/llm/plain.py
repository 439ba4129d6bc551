"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def digest(data):
    return sha256(data).hexdigest()


def flags_to_spans(flags):
    offset, spans = 0, []
    for flag, run in groupby(flags):
        run_length = len(list(run))
        spans += [(offset, offset + run_length)] * bool(flag)
        offset += run_length
    return spans


def contamination(text, items, ngram_size=13):
    """Return a per-word match mask and the IDs of the matching benchmark items."""

    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = tokenize(text)
    hit_mask = [False] * len(words)
    matched_ids = set()
    positions_by_word = {}
    for position, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(position)
    for item_id, item in items:
        item = tokenize(item)
        size = min(ngram_size, len(item))
        for start in range(len(item) - size + 1 if item else 0):
            for position in positions_by_word.get(item[start], ()):
                if words[position : position + size] == item[start : start + size]:
                    hit_mask[position : position + size] = [True] * size
                    matched_ids.add(item_id)
    return hit_mask, sorted(map(str, matched_ids - {None}))


def find_duplicate_substrings(rows, window_size=50):
    """Yield each row's UTF-8 bytes and a per-byte removal mask."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        removal_mask = [False] * len(text)
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = [True] * window_size
        yield text, removal_mask


def find_repeated_passages(rows, window_size=35):
    """Yield each row's words and a per-word removal mask."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        words[i : i + window_size]
        for words in texts
        for i in range(len(words) - window_size + 1)
    )
    for words in texts:
        removal_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if counts[words[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = [True] * window_size
        yield words, removal_mask


def kept(values, removal_mask):
    return [value for value, is_removed in zip(values, removal_mask) if not is_removed]


def simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in range(num_shingles)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > num_shingles
    )


def groups(num_nodes, has_edge):
    """Return the connected component of each node as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for a, b in combinations(range(num_nodes), 2):
        if components[a] is not components[b] and has_edge(a, b):
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def min_non_null(values):
    return min((value for value in values if value is not None), default=None)


def simhash_groups(rows, max_distance=3):
    fingerprints = [simhash(text) for _, text in rows]
    return fingerprints, groups(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def best_fit_fills(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)
