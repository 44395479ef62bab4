"""The compiled merges against merging by rank and against the library."""

import os
import random

import numpy as np
import pytest

from panelspark.llm.merges import MergeTransducer, PieceCounts


def merged(run, merges):
    """Merge the leftmost pair of the lowest rank until none is left."""
    parts = [run[i:i + 1] for i in range(len(run))]
    while True:
        pairs = [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        if not pairs:
            return parts
        at = min(pairs)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def trained(rng, alphabet, size):
    """Merges as training leaves them: each joins tokens that earlier ones made, by how often they meet."""
    text, merges = bytes(rng.choices(alphabet, k=400)), []
    while len(merges) < size:
        parts = merged(text, merges)
        made = {a + b for a, b in merges}
        pairs = [pair for pair in zip(parts, parts[1:]) if pair[0] + pair[1] not in made]
        if not pairs:
            break
        merges.append(max(sorted(set(pairs)), key=pairs.count))
    return merges


@pytest.mark.parametrize("seed", range(6))
def test_counts_equal_merging_by_rank(seed):
    rng = random.Random(seed)
    alphabet = b"ab" if seed % 2 else b"abcd"
    merges = trained(rng, alphabet, 25)
    for most_states in (8, 100_000):  # few states: compiled anew again and again
        transducer = MergeTransducer(merges, most_states)
        for _ in range(300):
            run = bytes(rng.choices(alphabet + b"z", [5] * len(alphabet) + [1], k=rng.randrange(25)))
            assert transducer.count(run) == len(merged(run, merges)), run
        assert len(transducer.states) <= most_states


def test_transitions_carry_the_change_in_tokens():
    transducer = MergeTransducer([(b"b", b"c"), (b"a", b"bc")])
    assert [transducer.count(b"abc"[:end]) for end in range(4)] == [0, 1, 2, 1]
    assert sorted({change for _, change in transducer.moves.values()}) == [-1, 1]


def test_counts_equal_the_library_on_long_and_odd_runs():
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    library.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    with open(file, encoding="utf-8") as opened:
        transducer = MergeTransducer.of_file(opened.read())
    rng = random.Random(7)
    runs = ["".join(rng.choices(letters, k=rng.randrange(1, 80)))
            for letters in ("etaoin shrdlu", "a=-. *_", "ACGT", "0123456789", "éèçàß漢字かな🙂", "\n\t  x") for _ in range(500)]
    runs += ["=" * 50_000, "".join(rng.choices("abcdefghij", k=50_000))]
    assert [transducer.count(run.encode()) for run in runs] == [
        len(found.ids) for found in library.encode_batch(runs, add_special_tokens=False)]


def test_piece_counts_start_anew_when_full():
    counts = PieceCounts(MergeTransducer([(b"a", b"b")]), most=3)
    data = np.frombuffer(b"abaabbab", np.uint8)
    first, last = np.array([0, 2, 3, 5, 6]), np.array([2, 3, 5, 6, 8])
    for _ in range(3):
        assert counts(data, first, last).tolist() == [1, 1, 1, 1, 1]
        assert counts(data, first[:1], last[2:3]).tolist() == [3]


def test_merges_that_make_a_token_twice_are_refused():
    with pytest.raises(ValueError):
        MergeTransducer([(b"a", b"b"), (b"b", b"c"), (b"ab", b"c"), (b"a", b"bc")])
