import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kiosque.llm import arrays
from kiosque.llm.burrows_wheeler import lcp_array, suffix_array, transform
from kiosque.llm.texts import to_text_batch, tokenize_words
from tests.llm.brute_force import windows

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
short_byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes)


def get_equivalence_classes(values):
    """Label each value with the index of its first occurrence, so equal values share a label."""
    values = list(values)
    return [values.index(value) for value in values]


@deterministic_settings
@given(st.lists(st.none() | st.text("a é\t\n\x0b\x1c ", max_size=12), min_size=2))
def test_tokenize_words_splits_on_ascii_whitespace_and_text_boundaries(texts):
    words = tokenize_words(to_text_batch(pa.array(texts, pa.string())[1:]))
    expected = [(text or "").encode().split() for text in texts[1:]]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert words.single_spaced().data.tobytes() == b" ".join(
        [b"", *sum(expected, []), b""]
    )


@deterministic_settings
@given(short_byte_strings, st.integers(1, 20))
def test_window_and_range_hashes_match_only_for_equal_content(text, width):
    data = np.frombuffer(text, np.uint8)
    assert get_equivalence_classes(
        arrays.rolling_hashes(data, width)
    ) == get_equivalence_classes(windows(text, width))
    assert arrays.rolling_min(data, width).tolist() == list(
        map(min, windows(text, width))
    )
    starts = np.arange(len(text) + 1)
    ends = np.minimum(starts + width, len(text))
    assert get_equivalence_classes(
        arrays.range_hashes(data, starts, ends)
    ) == get_equivalence_classes(text[a:b] for a, b in zip(starts, ends))


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_ranges_preserves_coverage_and_merges_adjacent_ranges(ranges):
    starts, sizes = np.array(ranges, int).reshape(-1, 2).T
    merged = arrays.merge_ranges(starts, starts + sizes)
    expected = sorted(
        {start + offset for start, size in ranges for offset in range(size)}
    )
    assert (
        arrays.members(*merged).tolist()
        == np.flatnonzero(arrays.ranges_to_mask(40, *merged)).tolist()
        == expected
    )
    assert (merged[0][1:] > merged[1][:-1]).all()


@deterministic_settings
@given(short_byte_strings, st.integers(1, 4), st.integers(1, 50))
def test_lcp_array_matches_brute_force_up_to_threshold(pattern, repeats, threshold):
    text = pattern * repeats
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data, threshold)
    prefixes = [text[start : start + threshold] for start in suffixes]
    assert prefixes == sorted(
        text[start : start + threshold] for start in range(len(text) + 1)
    )

    expected_lcp = [
        max(n for n in range(len(a) + 1) if a[:n] == b[:n])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert lcp_array(transform(data, suffixes), threshold).tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_sorts_blocks_too_large_for_packed_sort():
    data = np.random.default_rng(0).integers(250, 256, 600_000).astype(np.uint8)
    text = data.tobytes()
    prefixes = [text[start : start + 12] for start in suffix_array(data, 12).tolist()]
    assert prefixes == sorted(prefixes)
