"""Tests that batched BPE merging matches sequential merging, using synthetic vocabularies with arbitrary ranks."""

from random import Random

import numpy as np
import pytest

from kerbside.llm.pair_merging import END, BpeMerges


def reference_token_count(text: str, ranks: dict[tuple[str, str], int]) -> int:
    tokens = list(text)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        _, pos = min(candidates)
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return len(tokens)


@pytest.mark.parametrize("most_waiting", [0, 2, 100])
@pytest.mark.parametrize("distinct_ranks", [1, 3, 1000])
def test_matches_reference_with_tied_and_unordered_ranks(
    monkeypatch, distinct_ranks, most_waiting
):
    monkeypatch.setattr("kerbside.llm.pair_merging._MOST_WAITING", most_waiting)
    for seed in range(60):
        rng, vocab, ranks = Random(seed), {"a": 0, "b": 1, "c": 2}, {}
        for _ in range(rng.randrange(25)):
            left, right = rng.choices(
                list(vocab), [len(token) ** -2 for token in vocab], k=2
            )
            ranks[left, right] = rng.randrange(distinct_ranks)
            vocab.setdefault(left + right, len(vocab))
        merge_table = [
            (vocab[left], vocab[right], vocab[left + right], rank)
            for (left, right), rank in ranks.items()
        ]
        merges = BpeMerges(*np.array(merge_table, np.int32).reshape(-1, 4).T)
        texts = ["".join(rng.choices("aaabbc", k=length)) for length in range(40)]
        symbols = np.array(
            [symbol for text in texts for symbol in [*map(vocab.get, text), END]],
            np.int32,
        )
        assert merges.surviving_symbols(symbols).tolist() == [
            reference_token_count(text, ranks) for text in texts
        ]
