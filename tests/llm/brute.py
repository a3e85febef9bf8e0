"""Plain single-machine versions of the operators' rules, to compare results with."""

import hashlib
import re

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def overlap(text, items, window=13):
    """(n_words, n_hit, sorted ids of items that occur) by looking at every position."""
    words = ALNUM.findall(lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        w = ALNUM.findall(lower(item_text))
        n = min(window, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if windows and tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def shingles(text, width):
    w = WORDS.findall(lower(text))
    n = min(width, len(w))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()


def components(docs, width, percent):
    """doc_id -> (number of shingles, smallest linked doc_id), comparing all pairs."""
    sets = {d: shingles(t, width) for d, t in docs}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    by_gram = {}
    for d, s in sets.items():
        for g in s:
            by_gram.setdefault(g, []).append(d)
    for a, s in sets.items():
        shared = {}
        for g in s:
            for b in by_gram[g]:
                if b < a:
                    shared[b] = shared.get(b, 0) + 1
        for b, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[b]) - n):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), find(d)) for d in sets}


def rules(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text = text or ""
    words = WORDS.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            dup += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for p in at.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered))


def phrase_places(text, phrases):
    """[(start, label)] of every place where a phrase's words stand."""
    words = ALNUM.findall(lower(text))
    out = []
    for phrase, label in phrases.items():
        p = phrase.split()
        out += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(out)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()
