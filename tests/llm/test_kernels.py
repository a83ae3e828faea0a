"""Test the NumPy kernels against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import byte_cnn
from macropanel.llm.arrays import (
    iter_bounded_slices,
    splitmix64_finalize,
    rolling_hashes,
    sliding_window_argmin,
)
from macropanel.llm.bit_packing import required_bit_width, pack_bits, unpack_bits
from macropanel.llm.suffix_array import NO_SYMBOL, SuffixArray
from macropanel.llm.texts import WHITESPACE, split
from tests.llm.corpora import words_of

no_deadline = settings(deadline=None)
small_alphabet_lists = st.lists(st.integers(0, 2), max_size=40)


@no_deadline
@given(st.lists(st.text("ab \t\né\xa0", max_size=12), min_size=1, max_size=6))
def test_split_tokenizes_each_text(texts):
    words = split(pa.array(["skipped", *texts], pa.binary())[1:], WHITESPACE)
    codes, vocabulary = words.encode()
    decoded = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    assert [decoded[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        *map(words_of, texts)
    ]


@no_deadline
@given(small_alphabet_lists, st.integers(1, 7))
def test_rolling_hashes_identify_equal_windows_and_argmin_picks_first_minimum(
    values, width
):
    hashes = splitmix64_finalize(np.array(values))
    starts = np.arange(len(values) - width + 1)
    windows = [tuple(values[start : start + width]) for start in starts]
    window_hashes = rolling_hashes(hashes, starts, width).tolist()
    assert (
        len(set(window_hashes))
        == len(set(windows))
        == len(set(zip(window_hashes, windows)))
    )
    expected_argmins = [
        start + hashes[start : start + width].argmin() for start in starts
    ]
    assert sliding_window_argmin(hashes, width).tolist() == expected_argmins


def test_bounded_slices_isolate_oversized_elements():
    slices = iter_bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@no_deadline
@given(small_alphabet_lists, small_alphabet_lists, st.integers(1, 4))
def test_suffix_array_is_sorted_and_finds_all_maximal_matches(
    text, pattern, min_length
):
    text, pattern = [*text, 9], [*pattern, NO_SYMBOL]
    index = SuffixArray(np.array(text))
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )

    expected = []
    for start in range(len(pattern)):
        for text_pos in range(len(text)):
            length = next(
                n
                for n in range(len(pattern))
                if pattern[start + n] != text[text_pos + n]
            )
            if length >= min_length and pattern[start - 1] != text[text_pos - 1]:
                expected.append((start, text_pos, length))
    starts = np.arange(len(pattern))
    batches = index.longest_matches(
        np.array(pattern), starts, np.full(len(starts), min_length)
    )
    assert sorted(match for batch in batches for match in zip(*batch)) == expected


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    for count in (0, 1, 8, 21):
        values = np.random.default_rng(bits).integers(2**bits, size=count)
        values[-1:] = 2**bits - 1
        bitstream = sum(int(value) << bits * i for i, value in enumerate(values))
        assert pack_bits(values, bits) == bitstream.to_bytes(
            -(-count * bits // 8), "little"
        )
        assert (
            unpack_bits(pack_bits(values, bits), count, bits).tolist()
            == values.tolist()
        )


def test_bit_packing_uses_minimum_width_and_rejects_invalid_input():
    assert [required_bit_width(size) for size in (1, 2, 3, 32000, 65536, 65537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)
    with pytest.raises(ValueError, match="too few"):
        unpack_bits(b"\0", 3, 3)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteCnn(
        *(param.astype(float) for param in byte_cnn.init_network(3, rng))
    )
    windows = rng.integers(97, 123, (6, byte_cnn.WINDOW_BYTES), np.uint8)
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, grads in zip(network, network.gradient(windows, labels)):
        max_grad_index = np.abs(grads).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grads.flat[max_grad_index], rel=1e-3
        )
