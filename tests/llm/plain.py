"""Plain-Python statements of what the corpus operations return, for small inputs."""

import hashlib
import heapq
import re

import xxhash


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def secret_spans(text):
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def quality_counts(text):
    text = text or ""
    blank = "[\x20\x09-\x0D]"
    words = [w for w in re.split(blank + "+", text) if w]
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for starts in at.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [x for x in text.split("\n") if re.sub(blank, "", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(repeated))


def fingerprint(text, size=4):
    words = [w for w in re.split("[\x20\x09-\x0D]+", ascii_lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_components(rows, radius=4):
    """Smallest id reachable, by row."""
    prints = [fingerprint(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [(doc_id, f"{p:016x}", least.get(find(i))) for i, ((doc_id, _), p) in enumerate(zip(rows, prints))]


def benchmark_overlap(texts, items, window=13):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    windows = {}
    for item, text in items:
        found = words(text)
        width = min(window, len(found))
        for i in range(len(found) - width + 1 if found else 0):
            windows.setdefault(tuple(found[i:i + width]), set()).add(str(item))
    out = []
    for text in texts:
        found, hit, seen = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(found) - width + 1):
                ids = windows.get(tuple(found[i:i + width]))
                if ids:
                    seen |= ids
                    hit |= set(range(i, i + width))
        digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
        out.append((len(found), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(found)))
    return out


def repaired(rows):
    """Faults, cost, edits and repaired lines of one conversation of (turn, role, text): cheapest path over all edits."""
    blank = "\x20\x09-\x0D"
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = [r[0] for r in rows if r[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.sub(f"[{blank}]+$", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, own, text = rows[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                if own[:1] == role[0] or (not last and own[:1] == "s"):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, own[0], (*lines, f"{own}:{text}")))
                heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, role[0], (*lines, f"{role}:{text}")))


def spelling_groups(counts, least=3, letters=5):
    """(word, form, root, n, n_near, form_n) of words that become equal when one letter is left out or put in."""
    words = {w: n for w, n in counts.items() if n >= least and len(w) >= letters}

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
