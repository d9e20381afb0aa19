"""Plain versions of the corpus operators, row by row and pair by pair, to compare results with."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def base_counts(text):
    """(words, their characters, symbols, repeated lines, words in repeated 8-word windows)."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def similar_groups(texts, width, percent):
    """For each text the positions of its group, found by comparing all pairs that share a shingle."""
    sets, holders = [shingles(t, width) for t in texts], defaultdict(list)
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].append(i)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, s in enumerate(sets):
        shared = Counter(j for shingle in s for j in holders[shingle] if j < i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i in range(len(texts)):
        groups[find(i)].append(i)
    return [groups[find(i)] for i in range(len(texts))], [len(s) for s in sets]


def units(text):
    """[blanks before, words] of every sentence of a line, or of sixteen words of it at most."""
    out, words = [], 16
    for blanks, word in re.findall(r"(\s*)([^\s。！？]+[。！？]*|[。！？]+)", text, re.ASCII):
        if words == 16 or "\n" in blanks or re.search(r"""[.!?…。！？]["'”’»)\]]?$""", out[-1][1]):
            out.append([blanks, word])
            words = 1
        else:
            out[-1][1] += blanks + word
            words += 1
    return out


def without_repeated_passages(rows):
    """Texts of (doc_id, text) rows, in order of their ids, without windows of three units seen before.

    A text of fewer units is one window.  A later occurrence that overlaps the first one within its text
    loses only what lies behind the first."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        parts = units(text)
        gone = set()
        for i in range(max(len(parts) - 2, min(len(parts), 1))):
            first = seen.setdefault(tuple(p[1] for p in parts[i:i + 3]) + (len(parts) < 3,), (doc, i))
            if first != (doc, i):
                gone.update(range(max(i, first[1] + 3) if first[0] == doc else i, min(i + 3, len(parts))))
        kept, broken, cut = "", False, False
        for i, (blanks, words) in enumerate(parts):
            if i in gone:
                broken, cut = broken or "\n" in blanks, True
                continue
            if cut and not kept:
                blanks = blanks.split("\n", 1)[1] if "\n" in blanks else ""
            elif cut and broken and "\n" not in blanks:
                blanks = "\n"
            kept, broken, cut = kept + blanks + words, False, False
        out[doc] = kept + text[len(text.rstrip(" \t\n\r\f\v")):] if parts and len(parts) - 1 not in gone else kept if gone else text
    return out


def host_and_path(url):
    if not url or "://" not in url:
        return "", ""
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


def longest_rule(host, path, rules):
    """(rule, verdict) of the longest rule for the host or a domain above it whose path the URL's path starts with."""
    fits = [(h + p, verdict) for verdict, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda fit: len(fit[0]), default=(None, "allow"))


def hard_negatives(rows, anchors, positives=5, negatives=10):
    """(anchor, positive, rank, negative, their scores) from (id, vector, label) rows, comparing all pairs."""
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(set(anchors) & set(usable)):
        vector, label = usable[a]
        scores = {same: sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, other) in usable.items()
                               if i != a and len(v) == len(vector) and (other == label) == same) for same in (True, False)}
        for p, positive in scores[True][:positives]:
            close = [(n, i) for n, i in scores[False] if -30 * p <= -100 * n <= -90 * p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(close[:negatives], 1)]
    return out


def benchmark_passages(text, items, length=10):
    """(words, words in windows of items, ids of these items) of a text, trying every window at every place."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = word.findall((text or "").translate(LOWER)), set(), set()
    for item, passage in items:
        theirs = word.findall((passage or "").translate(LOWER))
        size = min(length, len(theirs))
        for window in {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


def fill_in_middle(doc, text):
    """(output, characters, form, characters of prefix and middle), cutting by characters."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, len(text), "plain", None, None
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(text), "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(text), "psm", a, b - a
