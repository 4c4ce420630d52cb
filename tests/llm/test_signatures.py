import numpy as np

from cabmeter.llm.jaccard import signatures


def signed(sets):
    values = np.concatenate([np.sort(s) for s in sets])
    codes, owners = signatures(values, np.array([len(s) for s in sets]))
    return [set(codes[owners == i].tolist()) for i in range(len(sets))]


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(2)
    for trial in range(1500):
        size = int(draw.integers(1, 40) if trial % 3 else draw.integers(40, 900))
        one = draw.integers(0, 2**64, size, dtype=np.uint64)
        other = one[draw.permutation(size)[int(draw.integers(0, size // 4 + 1)):]]
        added = (size * 4 - 3 * len(one)) // 3 if len(other) == size else int((len(other) / 0.75) - size)
        other = np.append(other, draw.integers(0, 2**64, max(0, min(added, size // 3)), dtype=np.uint64))
        shared = len(np.intersect1d(one, other))
        if 100 * shared >= 75 * (len(one) + len(other) - shared):
            first, second = signed([one, other])
            assert first & second, (len(one), len(other), shared)


def test_a_common_footer_leaves_most_pairs_apart():
    draw = np.random.default_rng(3)
    footer = draw.integers(0, 2**64, 8, dtype=np.uint64)
    sets = [np.append(draw.integers(0, 2**64, int(draw.integers(60, 160)), dtype=np.uint64), footer) for _ in range(2000)]
    holders: dict[int, list[int]] = {}
    for i, codes in enumerate(signed(sets)):
        for code in codes:
            holders.setdefault(code, []).append(i)
    pairs = {(a, b) for group in holders.values() for k, a in enumerate(group) for b in group[k + 1:]}
    assert len(pairs) < 0.15 * 2000 * 1999 / 2
