"""Plain single-process versions of the document operators, to compare results with."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCH_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs, items, window=13):
    sought = defaultdict(set)
    for item, text in items:
        w = BENCH_WORD.findall(lower(text))
        for i in range(max(1, len(w) - window + 1) if w else 0):
            sought[tuple(w[i:i + window])].add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = BENCH_WORD.findall(lower(text)), set(), set()
        for n in {len(x) for x in sought}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in sought:
                    hit |= set(range(i, i + n))
                    found |= sought[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), len(found), sha(",".join(sorted(found))), len(hit) > 0 and 20 * len(hit) >= len(w)))
    return out


def without_shared_lines(docs, least=10):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or seen[key(x)] < least]
        out.append((doc, len(lines), len(lines) - len(left), sha("\n".join(left))))
    return out


def quality_counts(text):
    text = text or ""
    w = WORD.findall(text)
    seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def fold(doc, n):
    return zlib.crc32(str(doc).encode()) % n if doc is not None else -1


def token_scores(docs):
    words = {i: WORD.findall(lower(t)) + [None] for i, (_, t) in enumerate(docs)}
    seen = Counter(w for i, (d, _) in enumerate(docs) if fold(d, 7) != 2 for w in words[i])
    n = sum(seen.values())
    return [(d, fold(d, 7) == 2, len(words[i]), sum(seen[w] > 0 for w in words[i]), n,
             sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in words[i])) for i, (d, _) in enumerate(docs)]


def automaton_scores(docs, learn, order, strength):
    """Text probabilities by building a backoff automaton of the texts in ``learn`` and following its arcs."""
    texts = {d: [*WORD.findall(lower(t or "")), None] for d, t in docs}
    counts = Counter(tuple(t[i:i + n]) for d, t in texts.items() if d in learn for n in range(1, order + 1) for i in range(len(t) - n + 1))
    single = [c for g, c in counts.items() if len(g) == 1]

    def share(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (sum(single) + len(single) + 1)
        return (counts[gram] + strength * share(gram[1:])) / (counts[gram[:-1]] + strength)

    arcs = {g: math.log10(share(g)) for g in counts}
    failure = {g: math.log10(strength / (c + strength)) for g, c in counts.items() if len(g) < order}
    out = {}
    for d, words in texts.items():
        state, total = (), 0.0
        for w in words:
            while state and (*state, w) not in arcs:
                total, state = total + failure[state], state[1:]
            total += arcs.get((*state, w), math.log10(share((w,))))
            state = (*state, w)[-(order - 1):]
            while state and state not in failure:
                state = state[1:]
        out[d] = total
    return out


def archived(pages):
    largest = {}
    for page, html in pages:
        if page is not None:
            largest[html or ""] = max(largest.get(html or "", page), page)
    out = []
    for page, html in pages:
        data, first = (html or "").encode(), largest.get(html or "")
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        same = first is None or first == page
        out.append((page, len(data), digest, "response" if same else "revisit", None if same else first, None))
    return out


def without_repeats(docs, length=50):
    first, out = {}, []
    texts = [(d, (t or "").encode()) for d, t in docs]
    order = lambda d: (d is None, d or 0)
    for d, t in texts:
        for i in range(len(t) - length + 1):
            s = t[i:i + length]
            if s not in first or order(d) < order(first[s]):
                first[s] = d
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if order(first[t[i:i + length]]) < order(d):
                gone[i:i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((d, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


def near_duplicates(docs):
    sets = []
    for doc, text in docs:
        w = WORD.findall(lower(text))
        sets.append((doc, {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()))
    root = {d: d for d, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    have = defaultdict(list)
    for i, (d, s) in enumerate(sets):
        shared = Counter(j for x in s for j in have[x])
        for j, n in shared.items():
            if d is not None and sets[j][0] is not None and 100 * n >= 75 * (len(s) + len(sets[j][1]) - n):
                a, b = sorted((find(d), find(sets[j][0])))
                root[b] = a
        for x in s:
            have[x].append(i)
    return [(d, len(s), None if d is None else find(d), d is None or find(d) == d) for d, s in sets]
