"""Naive reference implementations of the operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

from tokenizers import Tokenizer

from isohyet.llm.tokens import tokenizer_file


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def encode_texts(tokenizer_name: str, texts, eos_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_groups(rows, width: int, threshold: float) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set & right_set
        and len(left_set & right_set) >= min_similarity * len(left_set | right_set)
    ]
    components = find_connected_components(range(len(rows)), edges)
    member_ids = {i: {rows[j][0] for j in components[i]} - {None} for i in components}
    return [
        (row[0], len(shingle_sets[i]), min(member_ids[i], default=None))
        for i, row in enumerate(rows)
    ]


def remove_duplicate_spans(rows, window: int) -> list[tuple]:
    """Return the ID, original size in bytes, removed spans and remaining bytes of each row."""
    contents = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        c[i : i + window] for c in contents for i in range(len(c) - window + 1)
    )
    results = []
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        runs = groupby(range(len(content)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(content),
                [(run[0], run[-1] + 1) for run in duplicate_runs],
                remaining,
            )
        )
    return results
