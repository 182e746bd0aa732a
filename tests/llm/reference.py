"""Plain versions of the operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})


def components(rows: list[tuple], size: int, percent: int) -> list[tuple]:
    """(doc_id, set size, smallest linked doc_id, kept) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return sorted((doc, len(sets[i]), smallest[label[i]], smallest[label[i]] == doc) for i, (doc, _) in enumerate(rows))


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """(doc_id, words, words removed, text left)."""
    first: dict[tuple, tuple] = {}
    found = []
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), (doc, i)) != (doc, i):
                gone[i : i + window] = [True] * window
        found.append((doc, len(words), sum(gone), " ".join(x for x, out in zip(words, gone, strict=True) if not out)))
    return found


def text_counts(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(repeated)


def edit_distance(item: list, text: list) -> tuple[int, int]:
    """Smallest distance of the item to any stretch of the text, and where the first such stretch ends."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        after = [i]
        for j, y in enumerate(text, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (x != y)))
        row = after
    return min(row), row.index(min(row))


def fingerprint_groups(rows: list[tuple], size: int) -> list[tuple]:
    """(doc_id, SimHash fingerprint, smallest linked doc_id) by comparing all pairs."""
    prints = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes)))
    label = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if label[i] != label[j] and (a ^ b).bit_count() <= 2:
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min(rows[i][0] for i in range(len(rows)) if label[i] == x) for x in label}
    return sorted((doc, f"{prints[i]:016x}", smallest[label[i]]) for i, (doc, _) in enumerate(rows))


def divergence(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """(lang, source, part, item, value, rank) of (text, lang, source)."""
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [x.translate(LOWER) for x in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    found = []
    distance = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in having:
        kept = [x for x, n in having[lang].items() if n >= least]
        own = {source: x for (of, source), x in counts.items() if of == lang}

        def prices(counter: Counter) -> dict:
            total = sum(counter[x] for x in kept) + 2 * len(kept)
            return {x: 1 + 10**9 * (counter[x] + 2) // total for x in kept}

        price, all_of = {x: prices(n) for x, n in own.items()}, prices(sum(own.values(), Counter()))
        for source, p in price.items():
            others = [(-sum(distance(p[x], q[x]) for x in kept), other.encode()) for other, q in price.items() if other != source]
            terms = [(-distance(p[x], all_of[x]), x.encode()) for x in kept if own[source][x] and p[x] > all_of[x]]
            for part, values in (("pair", sorted(others)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)]
    return sorted(found)


def collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang)."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = []
    for lang, count in counts.items():
        phrases = [x for x, a in count.items() if len(x) > 1 and a >= least]
        inner = lambda x: {x[i : i + n] for n in range(2, len(x)) for i in range(len(x) - n + 1)}
        within = {y for x in phrases for y in inner(x) if 100 * count[x] >= 80 * count[y]}
        scored = []
        for x in phrases:
            score, k = min((2000000 * count[x] // (count[x[:k]] + count[x[k:]]), k) for k in range(1, len(x)))
            scored.append((-score, -count[x], " ".join(x).encode(), count[x[:k]], count[x[k:]], x in within))
        kept = sorted(x[:-1] for x in scored if not x[-1])[:top]
        found += [(lang, i, x.decode(), -a, head, tail, total[lang], -score) for i, (score, a, x, head, tail) in enumerate(kept, 1)]
    return sorted(found)
