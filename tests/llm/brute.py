"""Plain Python versions of what the operators compute, for small inputs."""

import re
from collections import defaultdict


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def classes(texts, threshold=0.8):
    """The least position linked to each text, and its number of different similar texts."""
    sets = [frozenset(shingles(t)) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= threshold * len(a | b):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
                if a != b:
                    links[i].add(b)
                    links[j].add(a)
    return [top(i) for i in range(len(texts))], [len(links[i]) for i in range(len(texts))]


def benchmark_hits(text, items, window=10):
    """Words of the text inside item windows, and the items with such windows."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i:i + n] == w[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def without_repeats(texts, keys, least):
    """The words of each text outside runs that a text with a lower key has."""
    own = [(t or "").split() for t in texts]
    runs = [[tuple(w[i:i + least]) for i in range(len(w) - least + 1)] for w in own]
    first = {}
    for key, found in zip(keys, runs, strict=True):
        for run in found:
            first[run] = min(key, first.get(run, key))
    cut = [{i + d for i, run in enumerate(found) if first[run] < key for d in range(least)}
           for key, found in zip(keys, runs, strict=True)]
    return [[x for i, x in enumerate(w) if i not in c] for w, c in zip(own, cut, strict=True)]
