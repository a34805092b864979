"""Logistic mixing of predictors with hashed contexts, over the bytes of whole texts.

A text is its words, each closed by a space, and a newline. Each byte is found by yes-or-no decisions down a Huffman tree, so
frequent bytes take few. Each predictor looks at some of what stands before: the last one, two, three or four bytes, the beginning
of the word, or that together with the word before. It keeps counts of zeros and ones in a table of fixed size. Their log-odds are
combined by weights chosen by the decision's place and by how many of the longest contexts were seen in training. A last
table corrects the mixed probability by how often such estimates came true.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barline.llm.text import WHITE, Words, distinct, mixed, prefix_hashes, sums

PREDICTORS = 6
LONGEST = 3  # of the predictors, the last ones, whose contexts choose the weights
SLOTS = 1 << 20  # in lines of 16, one line for each context and four decisions
LINE_SHIFT = np.uint32(32 - 16)
PLACES = 8  # decisions with weights of their own; later ones share the last
GATES = PLACES * (LONGEST + 1)
LEVELS = 33  # steps of mixed log-odds in the correcting table
RATE = 0.02
STEP = 1 << 14  # bytes predicted at a time, so that their arrays stay in the cache
FIRST = (np.arange(PREDICTORS) * SLOTS)[:, None]


class Tree(NamedTuple):
    """How many decisions lead to each byte and, by place and byte, their outcomes, their nodes and their slots in a line."""

    size: np.ndarray
    bit: np.ndarray
    node: np.ndarray
    near: np.ndarray


def huffman_tree(counts: np.ndarray) -> Tree:
    """The tree with the fewest decisions for bytes as frequent as ``counts``; the rarest count as one in 4,096."""
    least = max(1, counts.sum() / 4096)
    heap = [(max(float(n), least), byte, [byte]) for byte, n in enumerate(counts)]
    paths: list[list[tuple[int, int]]] = [[] for _ in heap]
    for node in range(len(heap) - 2, -1, -1):
        (n, _, zeros), (m, _, ones) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in enumerate((zeros, ones)):
            for byte in side:
                paths[byte].append((node, bit))
        heapq.heappush(heap, (n + m, 256 + 255 - node, zeros + ones))
    size = np.array([len(path) for path in paths])
    bits, nodes, near = np.zeros((3, size.max(), len(paths)), np.int64)
    for byte, path in enumerate(paths):
        for place, (node, bit) in enumerate(reversed(path)):
            nodes[place, byte], bits[place, byte] = node, bit
            near[place, byte] = 2 * near[place - 1, byte] + bits[place - 1, byte] if place % 4 else 1
    return Tree(size.astype(np.uint8), bits, nodes, near)


EVEN = huffman_tree(np.ones(256))


class Mixer(NamedTuple):
    """Log-odds by slot, one table after the other; weights by gate; corrected log-odds by node and step; the tree of bytes."""

    odds: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    tree: Tree


def untrained(tree: Tree = EVEN) -> Mixer:
    own = np.tile(np.linspace(-12, 12, LEVELS, dtype=np.float32), 256)
    return Mixer(np.zeros(PREDICTORS * SLOTS, np.float32), np.full((PREDICTORS, GATES), 0.3, np.float32), own, tree)


def spelled(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with a space after each word and a newline at each end, and where each text begins."""
    data, kept = words.data.copy(), ~WHITE[words.data]
    data[words.end], kept[words.end] = 0x20, True
    bounds = np.append(0, np.cumsum(kept))[words.doc_bounds]
    return np.insert(data[kept], bounds[1:], 0x0A), bounds + np.arange(len(bounds))


class Cases(NamedTuple):
    """Words together with what their chances depend on: the word before and the last four bytes. Equal cases stand once.

    ``data`` has the bytes of each case's word and its end. For each byte, ``recent`` has the four before it, ``begun`` a hash of the
    word so far, and ``after`` one of that and the word before. ``size`` has the bytes of each case, ``count`` how often it
    occurs, and ``which`` the case of each word and end in the order of the texts.
    """

    data: np.ndarray
    recent: np.ndarray
    begun: np.ndarray
    after: np.ndarray
    size: np.ndarray
    count: np.ndarray
    which: np.ndarray


def cases(data: np.ndarray, bounds: np.ndarray, merged: bool = True) -> Cases:
    """The cases of spelled texts; without ``merged`` every word stays a case of its own, in order."""
    ends = np.flatnonzero((data == 0x20) | (data == 0x0A))
    start = np.append(0, ends + 1)[:-1]
    size, begun, recent = ends + 1 - start, prefix_hashes(data, start, ends + 1 - start), _last_bytes(data, bounds)
    before = begun[np.append(0, ends)[:-1]]
    before[np.searchsorted(start, bounds[:-1])] = 1
    before = mixed(before + np.uint64(6))
    if merged:
        word = mixed(begun[ends] + data[ends])
        whole = mixed(word + mixed(before * np.uint64(3) + recent[start]))
        # Equal words stand together, so that their contexts are still in the cache.
        key = word >> np.uint64(44) << np.uint64(44) | whole >> np.uint64(20)
        first, which, count = distinct(key)
        start, size, before = start[first], size[first], before[first]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        data, recent, begun = data[at], recent[at], begun[at]
    else:
        which, count = np.arange(len(start)), np.ones(len(start), np.int64)
    begun = (begun >> np.uint64(32)).astype(np.uint32)
    return Cases(data, recent, begun, begun + np.repeat((before >> np.uint64(32)).astype(np.uint32), size), size, count, which)


def _last_bytes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The four bytes before each position as one number, the last one lowest; zeros stand before a text."""
    padded, code = np.append(np.zeros(4, np.uint8), data), np.zeros(len(data), np.uint32)
    for back in range(4):
        code |= padded[3 - back: 3 - back + len(data)].astype(np.uint32) << np.uint32(8 * back)
    for place in range(4):
        at = bounds[:-1] + place
        code[at[at < len(data)]] &= np.uint32((1 << 8 * place) - 1)
    return code


def _spread(h: np.ndarray) -> np.ndarray:
    h = h * np.uint32(0x85EBCA6B)
    return h ^ (h >> np.uint32(15))


def _hashed(recent: np.ndarray, begun: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Context hashes by predictor."""
    return np.stack([*_recent_hashes(recent), begun, _spread(after)])


def _recent_hashes(recent: np.ndarray) -> list[np.ndarray]:
    return [_spread((recent & np.uint32((1 << 8 * back) - 1)) + np.uint32(back * 0x3C6EF372 % 2**32)) for back in range(1, 5)]


def _parts(found: Cases, tree: Tree, group: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some bytes at a time, those with the most decisions first: their positions, the bytes, and context hashes by predictor.

    With ``group`` that many bytes stay together in their order; otherwise bytes with equally many decisions do.
    """
    order = None if group else np.argsort(~tree.size[found.data], kind="stable")
    step = group or STEP
    for at in range(0, len(found.data), step):
        which = order[at: at + step] if group is None else at + np.argsort(~tree.size[found.data[at: at + step]], kind="stable")
        yield which, found.data[which], _hashed(found.recent[which], found.begun[which], found.after[which])


def decisions(tree: Tree, data: np.ndarray, hashed: np.ndarray, first: np.ndarray = FIRST) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """For each place: the outcomes, slots by predictor, the place, and the nodes, of the first bytes, which still have a decision there.

    ``first`` has the first slots of the predictors that ``hashed`` is for.
    """
    done = np.cumsum(np.bincount(tree.size[data]))
    data = data.astype(np.intp)  # once, not with each look-up
    for place, n in enumerate((len(data) - done[:-1]).tolist()):
        data = data[:n]
        node = tree.node[place].take(data)
        if place % 4 == 0:
            line = ((hashed[:, :n] + node.astype(np.uint32) * np.uint32(0x2545F491)) * np.uint32(0x9E3779B1) >> LINE_SHIFT).astype(np.int64) * 16 + first
        yield tree.bit[place].take(data), line[:, :n] + tree.near[place].take(data), place, node


def count_bits(total: np.ndarray, words: Words, tree: Tree = EVEN) -> None:
    """Add the zeros and ones of the texts to ``total``, a pair of counts for every slot.

    Short contexts recur often, so equal bytes after an equal context are counted first and then added at once.
    """
    found = cases(*spelled(words), merged=False)
    for context, hashed, first in ((found.recent, _recent_hashes, FIRST[:4]), (found.begun, lambda x: [x], FIRST[4:5]),
                                   (found.after, lambda x: [_spread(x)], FIRST[5:])):
        key = np.sort(context.astype(np.uint64) << np.uint64(8) | found.data)
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        times, key = np.diff(at, append=len(key)).astype(total.dtype), key[at]
        data, context = key.astype(np.uint8), (key >> np.uint64(8)).astype(np.uint32)
        order = np.argsort(~tree.size[data], kind="stable")
        for start in range(0, len(order), STEP):
            which = order[start: start + STEP]
            n = times[which]
            for bit, slots, _, _ in decisions(tree, data[which], np.stack(hashed(context[which])), first):
                for one in slots * 2 + bit:
                    np.add.at(total, one, n[: len(bit)])


def log_odds(counts: np.ndarray) -> np.ndarray:
    odds = counts[1::2].astype(np.float32) + np.float32(0.4)
    odds /= counts[::2].astype(np.float32) + np.float32(0.4)
    return np.log(odds, out=odds)


def _mixed(mixer: Mixer, slots: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The predictors' log-odds, how many of the longest contexts were seen, and the mix."""
    inputs = mixer.odds.take(slots, mode="clip")  # all slots exist, and this mode needs no buffer
    seen = (inputs[-1] != 0).astype(np.int64)
    for one in inputs[-LONGEST: -1]:
        seen += one != 0
    # One mix for each number of contexts seen, of which each decision takes its own.
    mixes = np.zeros((LONGEST + 1, len(seen)), np.float32)
    for weight, one in zip(mixer.weights[:, min(place, PLACES - 1)::PLACES], inputs):
        mixes += weight[:, None] * one
    mix = mixes.ravel().take(seen * len(seen) + np.arange(len(seen)))
    return inputs, seen, np.clip(mix, -12, 12, out=mix)


def _step(mix: np.ndarray, node: np.ndarray) -> np.ndarray:
    return node * LEVELS + np.rint((mix + 12) * ((LEVELS - 1) / 24)).astype(np.int64)


def learn_weights(mixer: Mixer, words: Words) -> np.ndarray:
    """Weights after one online pass over the texts, a small group of bytes at a time."""
    weights = mixer.weights.copy()
    for _, data, hashed in _parts(cases(*spelled(words), merged=False), mixer.tree, group=2048):
        for bit, slots, place, _ in decisions(mixer.tree, data, hashed):
            inputs, seen, mix = _mixed(mixer._replace(weights=weights), slots, place)
            error = bit - 1 / (1 + np.exp(-mix))
            often = np.sqrt(np.maximum(np.bincount(seen, minlength=LONGEST + 1), 1))
            for weight, one in zip(weights[:, min(place, PLACES - 1)::PLACES], inputs):
                weight += RATE * np.bincount(seen, error * one, LONGEST + 1) / often
    return weights


def count_outcomes(mixer: Mixer, words: Words) -> np.ndarray:
    """How often each decision came out, by its node and the step of its mixed log-odds."""
    total, found = np.zeros(256 * LEVELS * 2), cases(*spelled(words))
    n = np.repeat(found.count, found.size)
    for which, data, hashed in _parts(found, mixer.tree):
        times = n[which]
        for bit, slots, place, node in decisions(mixer.tree, data, hashed):
            np.add.at(total, _step(_mixed(mixer, slots, place)[2], node) * 2 + bit, times[: len(bit)].astype(float))
    return total.astype(np.int64)


def refine(outcomes: np.ndarray) -> np.ndarray:
    """Log-odds of each step corrected by its outcomes; steps with few stay near their own value."""
    pair, own = outcomes.reshape(-1, 2), np.tile(1 / (1 + np.exp(-np.linspace(-12, 12, LEVELS))), 256)
    return np.log((pair[:, 1] + 20 * own) / (pair[:, 0] + 20 * (1 - own))).astype(np.float32)


def byte_chances(mixer: Mixer, found: Cases) -> np.ndarray:
    """The natural logarithm of each byte's probability after what stands before it, case after case."""
    total = np.zeros(len(found.data))
    for which, data, hashed in _parts(found, mixer.tree):
        unlikely = np.ones(len(data))
        for bit, slots, place, node in decisions(mixer.tree, data, hashed):
            mix = _mixed(mixer, slots, place)[2]
            final = (mix + mixer.refined.take(_step(mix, node))) * np.float32(0.5)
            unlikely[: len(bit)] *= 1 + np.exp(np.where(bit == 1, -final, final))
        total[which] = -np.log(unlikely)
    return total


def log_chance(mixer: Mixer, words: Words) -> np.ndarray:
    """The natural logarithm of the probability of each word, and of each text's end, after what stands before it."""
    found = cases(*spelled(words))
    return sums(byte_chances(mixer, found), np.append(0, np.cumsum(found.size)))[found.which]
