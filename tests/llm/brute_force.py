"""Brute-force reference implementations of the corpus operators, written for clarity rather than scale."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def find_connected_components(
    items: Sequence, has_edge: Callable[..., bool]
) -> list[int]:
    """Return the smallest index in each item's connected component."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and has_edge(items[i], items[j]):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots


def base_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        1 << (63 - i)
        for i, column in enumerate(zip(*bits))
        if 2 * column.count("1") > len(bits)
    )


def remove_repeated_lines(
    texts: Sequence[str | None], threshold: float = 0.8
) -> list[str | None]:
    line_ids, shingles = [], []
    for doc_idx, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            if WORD_PATTERN.search(line):
                trimmed = line.strip(" ")
                line_ids.append((doc_idx, line_no))
                shingles.append(
                    {
                        trimmed[start : start + 5]
                        for start in range(max(len(trimmed) - 4, 1))
                    }
                )
    roots = find_connected_components(
        shingles, lambda left, right: len(left & right) / len(left | right) >= threshold
    )
    removed = {line_id for i, line_id in enumerate(line_ids) if roots[i] != i}
    return [
        text
        and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_idx, line_no) not in removed
        )
        for doc_idx, text in enumerate(texts)
    ]


def remove_repeated_windows(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove duplicate byte windows and return the removed spans and remaining bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def match_url_rule(
    url: str | None, rules: Sequence[tuple[str, str, str]]
) -> tuple[str, str, str | None, str | None]:
    """Return the host, the path, and the name and verdict of the longest matching rule, if any."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, relative_path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + relative_path
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if (host == rule_host or host.endswith(f".{rule_host}"))
        and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
