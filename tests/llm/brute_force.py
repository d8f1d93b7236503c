"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

# PII regexes, without the backtracking guards that the library adds.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.sub("[^0-9]", "", match)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            luhn_doubled_sum = sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return (
                16 <= len(digits) <= 19
                and (sum(digits[-1::-2]) + luhn_doubled_sum) % 10 == 0
            )
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def connected_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def near_duplicate_groups(
    texts: Mapping[int, str | None],
) -> list[tuple[int, int, int, bool]]:
    """Return (id, shingle count, component, is_kept) using the exact Jaccard similarity of all overlapping pairs."""
    sizes = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts.items():
        shingles, overlaps = shingle_set(text), Counter()
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            overlaps.update(inverted_index[shingle])
            inverted_index[shingle].append(doc_id)
        edges += [
            (doc_id, other_id)
            for other_id, n in overlaps.items()
            if 100 * n >= 75 * (sizes[doc_id] + sizes[other_id] - n)
        ]
    roots = connected_component_roots(texts, edges)
    return sorted(
        (doc_id, sizes[doc_id], root, doc_id == root) for doc_id, root in roots.items()
    )


def nearest_ids(vectors: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
    return [
        int(index)
        for index in np.argsort(distances, kind="stable")[: k + 1]
        if index != query_id
    ][:k]
