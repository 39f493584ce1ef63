"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def runs(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open range of each maximal run of True values."""
    groups = (
        list(group)
        for is_set, group in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(group[0], group[-1] + 1) for group in groups]


def deduplicate_words(docs: dict[int, str], window_size: int) -> dict[int, list[str]]:
    first_doc_ids, kept_words = {}, {}
    for doc_id, text in sorted(docs.items()):
        words = split(text)
        mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                mask[start : start + window_size] = [True] * window_size
        kept_words[doc_id] = [
            word
            for word, is_duplicate in zip(words, mask, strict=True)
            if not is_duplicate
        ]
    return kept_words


def duplicate_byte_masks(
    docs: dict[int, str], window_size: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, text in sorted(docs.items()):
        data = text.encode()
        masks[doc_id] = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                masks[doc_id][start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
    return masks


def remove_masked_bytes(text: str, mask: Sequence[bool]) -> bytes:
    return bytes(
        byte
        for byte, is_masked in zip(text.encode(), mask, strict=True)
        if not is_masked
    )


def find_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to (smallest id in its connected component, degree)."""
    components, degrees = {node: {node} for node in ids}, dict.fromkeys(ids, 0)
    for left, right in edges:
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: (min(components[node]), degrees[node]) for node in components}


def similar_pairs(docs: dict[int, str], threshold: float) -> list[tuple[int, int]]:
    words_by_doc = {doc_id: split(text) for doc_id, text in docs.items() if split(text)}
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
        for doc_id, words in words_by_doc.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    return [
        (a, b)
        for (a, b), count in overlaps.items()
        if count / (len(shingles[a]) + len(shingles[b]) - count) >= threshold
    ]


def contamination(
    text: str, items: Sequence[tuple], ngram_size: int
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Return a text's word count, matched word count, matched benchmark item ids and matched character spans."""

    def find_words(value: str) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", value.encode().lower().decode()
            )
        )

    matches = find_words(text)
    words = [match.group() for match in matches]
    hit_mask = [False] * len(matches)
    matched_ids = set()
    normalized_text = f" {' '.join(words)} "
    for item_id, item_text in items:
        item_words = [match.group() for match in find_words(item_text or "")]
        for ngram in (
            item_words[start : start + ngram_size]
            for start in range(max(len(item_words) - ngram_size, 0) + 1)
        ):
            if ngram and f" {' '.join(ngram)} " in normalized_text:
                matched_ids.add(item_id)
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        hit_mask[start : start + len(ngram)] = [True] * len(ngram)
    spans = [
        (matches[run_start].start(), matches[run_end - 1].end())
        for run_start, run_end in runs(hit_mask)
    ]
    return len(words), sum(hit_mask), sorted(map(str, matched_ids - {None})), spans
