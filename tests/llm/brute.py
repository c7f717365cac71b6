"""Plain Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import math
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies(rows):
    """(key, text) rows to a sorted list of (key, key that stays, group size)."""
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    return sorted((key, max(groups[text or ""]), len(groups[text or ""])) for key, text in rows)


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + step for k, window in enumerate(windows) if times[window] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def shingle_set(text, size=5):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))}


def similar(rows, percent=75):
    """(key, text) rows to a sorted list of (key, set size, smallest key of its group)."""
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    holders = {}
    for k, found in enumerate(sets):
        for shingle in found:
            holders.setdefault(shingle, []).append(k)
    for a in range(len(rows)):
        overlap = Counter(b for shingle in sets[a] for b in holders[shingle] if b > a)
        for b, common in overlap.items():
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                root[find(b)] = find(a)
    least = {}
    for k, (key, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), key), key)
    return sorted((key, len(sets[k]), least[find(k)]) for k, (key, _) in enumerate(rows))


def unigram_scores(rows):
    """(key, text) rows to {key: (held_out, n_tokens, n_known, train_tokens, base_score)}."""
    end = None
    held = {key: zlib.crc32(str(key).encode()) % 7 == 2 for key, _ in rows}
    tokens = {key: [*WORD.findall((text or "").translate(LOWER)), end] for key, text in rows}
    counts = Counter(token for key, found in tokens.items() if not held[key] for token in found)
    total, distinct = sum(counts.values()), len(counts)
    return {key: (held[key], len(found), sum(counts[x] > 0 for x in found), total,
                  sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in found)) for key, found in tokens.items()}


RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/")]


def url_verdict(url, rules=RULES, otherwise="allow"):
    """host, path, rule and verdict for an address."""
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.translate(LOWER)
    best = None
    for verdict, rule in rules:
        own, _, start = rule.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            best = max(best or (0,), (len(rule), len(own), rule, verdict))
    return host, path, best and best[2], best[3] if best else otherwise


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(documents, items, top):
    """(key, text) rows to a sorted list of (item, rank, key, score)."""
    counts = [(key, Counter(TERM.findall((text or "").translate(LOWER)))) for key, text in documents]
    counts = [(key, found) for key, found in counts if found]
    n_documents, length = len(counts), sum(sum(found.values()) for _, found in counts)
    having = Counter(term for _, found in counts for term in found)
    out = []
    for item, text in items:
        terms, scores = set(TERM.findall((text or "").translate(LOWER))), []
        for key, found in counts:
            m = 10 + 90 * sum(found.values()) * n_documents // length
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * having[t] + 1)))
                        * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m)) for t in terms if found[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def openings(conversations):
    """{conversation: [(role, text), ...]} to a sorted list of (smallest conversation, depth, that of
    the parent, conversations, children, leaves, saved words, digest of those that end there)."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    out = []
    for node, keys in members.items():
        below = [x for x in members if x[:len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(WORD.findall(x[-1][1])) for x in below if x)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(node))
        out.append((min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys), len(children), len(leaves), saved, sha256(ends)))
    return sorted(out, key=str)
