"""Array helpers of the text operators."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm.tokens import grouping_order, mixed, tokens


@pytest.mark.parametrize("codes", [
    np.empty(0, np.uint64), np.array([5], np.uint64), mixed(np.arange(1000, dtype=np.uint64) % np.uint64(70)),
    np.array([3, 1, 2, 1, 3, 1 << 63], np.uint64),  # the small ones begin alike
])
def test_grouping_order_equals_a_stable_sort(codes):
    assert (grouping_order(codes) == np.argsort(codes, kind="stable")).all()


def test_long_words_with_a_pattern_differ():
    pattern = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join(pair[bit] for bit in pattern) for pair in ("ab", "ba")]
    codes = tokens([" ".join([*words, words[0]])]).codes
    assert codes[0] == codes[2] != codes[1]
