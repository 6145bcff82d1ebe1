"""Plain Python statements of what the operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

SPACE = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    return SPACE.findall((text or "").encode())


def kept_words(docs: list[tuple[int, str | None]], size: int) -> dict[int, list[bytes]]:
    """Words that no window covers whose words also start earlier."""
    seen, out = set(), {}
    for key, text in sorted(docs):
        own = words(text)
        gone = set()
        for i in range(len(own) - size + 1):
            window = tuple(own[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[key] = [w for i, w in enumerate(own) if i not in gone]
    return out


def overlap(text: str | None, items: dict[int, str | None], size: int) -> tuple[int, int, list[str]]:
    """(words, hit words, sorted ids of the items concerned)."""
    def split(t: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = split(text), set(), set()
    for key, item in items.items():
        item_words = split(item)
        n = min(size, len(item_words))
        windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(own) - n + 1 if n else 0):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(key))
    return len(own), len(hit), sorted(found)


def simhash(text: str | None) -> int:
    own = [w.lower() for w in words(text)]
    shingles = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], most: int) -> dict[int, int]:
    """Smallest key reachable over links of at most ``most`` bits."""
    left, out = sorted(prints), {}
    while left:
        root, reached = left[0], [left[0]]
        while reached:
            at = reached.pop()
            out[at] = root
            near = [k for k in left if k not in out and k not in reached and (prints[k] ^ prints[at]).bit_count() <= most]
            reached += near
        left = [k for k in left if k not in out]
    return out


def measures(text: str | None) -> dict[str, int]:
    own, raw = [w.decode() for w in words(text)], text or ""
    lines = [x for x in raw.split("\n") if words(x)]
    windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
    again = {i + j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for j in range(3)}
    return {"n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": len(re.findall(r"[#*$%&|<>]", raw)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def random_texts(seed: int, n: int, vocabulary: int = 60, longest: int = 120) -> list[str]:
    """Texts over a small vocabulary that share passages, some with odd white space and non-ASCII words."""
    draw = np.random.default_rng(seed)
    names = [f"w{i}" if i % 7 else f"é{i}ß" for i in range(vocabulary)]
    passages = [" ".join(draw.choice(names, 30)) for _ in range(4)]
    gaps = [" ", "  ", "\n", "\t", " \n", "  "]
    out = []
    for _ in range(n):
        text = "".join(w + gaps[g] for w, g in zip(draw.choice(names, draw.integers(0, longest)), draw.choice(6, longest, p=[.8, .05, .05, .04, .03, .03])))
        out.append(text + draw.choice(passages) + " end" if draw.random() < 0.4 else text)
    return out
