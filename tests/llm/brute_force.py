"""Plain Python versions of the corpus operations, for comparison on small inputs."""

import hashlib
import re
from collections import defaultdict

SPACE = re.compile(r"[\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def copies(docs):
    """doc_id -> (keep_id, group_size, kept, sha256)."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[SPACE.sub(" ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def space_words(text):
    return [w for w in SPACE.split((text or "").translate(LOWER)) if w]


def alphanumeric_words(text):
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def near_groups(docs, words, threshold):
    """doc_id -> (set size, smallest linked id)."""
    sets = {}
    for i, text in docs:
        w = space_words(text)
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = defaultdict(list)
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)
    for i, s in sets.items():
        common = defaultdict(int)
        for shingle in s:
            for other in holders[shingle]:
                common[other] += other < i
        for other, n in common.items():
            if n and n >= threshold * (len(s) + len(sets[other]) - n) - 1e-9:
                a, b = sorted((find(i), find(other)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def passages(docs, items, words):
    """doc_id -> (words, hit words, ids of the items found)."""
    windows = defaultdict(set)
    for item, text in items:
        w = alphanumeric_words(text)
        for k in range(max(1, len(w) - words + 1) if w else 0):
            windows[tuple(w[k:k + words])].add("" if item is None else str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        w, hit, found = alphanumeric_words(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= ids
        out[i] = (len(w), len(hit), sorted(found))
    return out


def phrase_places(docs, phrases):
    """doc_id -> (words, start words of the phrases, labels)."""
    out = {}
    for i, text in docs:
        w = alphanumeric_words(text)
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(w))
                 if w[k:k + phrase.count(" ") + 1] == phrase.split(" ")]
        out[i] = (len(w), sorted(k for k, _ in found), sorted({label for _, label in found}))
    return out
