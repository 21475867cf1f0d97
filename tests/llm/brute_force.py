"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_coverage_mask(size, starts, width):
    mask = bytearray(size)
    for start in starts:
        mask[start : start + width] = b"\1" * width
    return mask


def without_repeated_bytes(texts, length):
    """Remove duplicated byte windows and return the remaining bytes and removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(window for data in encoded for window in windows(data, length))
    results = []
    for data in encoded:
        starts = [
            start
            for start, window in enumerate(windows(data, length))
            if counts[window] > 1
        ]
        duplicate_mask = compute_coverage_mask(len(data), starts, length)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                remaining_bytes,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def without_repeated_passages(documents, length):
    """Return the words of each (id, text) pair, excluding passages that occur in a document with a lower id."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in documents if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(tuple(words(text)), length):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, text in documents:
        doc_words = tuple(words(text))
        indexed_windows = enumerate(
            windows(doc_words, length) if doc_id is not None else []
        )
        duplicate_mask = compute_coverage_mask(
            len(doc_words),
            [
                start
                for start, window in indexed_windows
                if first_doc_ids[window] < doc_id
            ],
            length,
        )
        results.append(
            [
                word
                for word, is_duplicate in zip(doc_words, duplicate_mask)
                if not is_duplicate
            ]
        )
    return results


def simhash(text, width=4):
    tokens = [word.encode().lower() for word in words(text)]
    shingles = windows(tokens, min(width, len(tokens))) if tokens else []
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def cluster_near_duplicates(fingerprints, radius):
    """Map each fingerprint to the minimum of its connected component, linking pairs within the Hamming ``radius``."""
    unvisited, cluster_ids = set(fingerprints), {}
    while unvisited:
        cluster = [min(unvisited)]
        unvisited.remove(cluster[0])
        for member in cluster:
            neighbours = {
                candidate
                for candidate in unvisited
                if ((member ^ candidate) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            cluster += neighbours
        cluster_ids |= dict.fromkeys(cluster, cluster[0])
    return cluster_ids


def find_overlapping_tokens(text, item, span=15, min_matches=12, min_item_tokens=7):
    """Return the positions of text tokens that match the benchmark item within a span that has enough matches."""
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_tokens) < min_item_tokens:
        return set()
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for item_position, token in enumerate(item_tokens):
        item_positions[token].append(item_position)
    for position, token in enumerate(text_tokens):
        for item_position in item_positions.get(token, ()):
            matches_by_offset[position - item_position].append(position)
    runs = (
        run
        for matches in matches_by_offset.values()
        for run in windows(matches, min(min_matches, len(item_tokens)))
    )
    return {position for run in runs if run[-1] - run[0] < span for position in run}


def compute_base_counts(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    doc_words = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(doc_words, 5))
    duplicate_mask = compute_coverage_mask(
        len(doc_words),
        [
            start
            for start, window in enumerate(windows(doc_words, 5))
            if counts[window] > 1
        ],
        5,
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(duplicate_mask),
    )
