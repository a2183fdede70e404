"""Brute-force Python reference implementations of the deduplication operators over (doc_id, text) rows."""

import math
from collections import Counter
from itertools import combinations, groupby

GROUP_COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size")


def _remove_duplicate_spans(rows, tokenize, width, within_document):
    """Yield (doc_id, token count, removed token count, removed ranges, remaining tokens) for each row."""
    tokenized_docs = [
        (doc_id, tokenize((text or "").encode())) for doc_id, text in rows
    ]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - width + 1):
            yield start, tokens[start : start + width], (
                math.inf if doc_id is None else doc_id,
                start * within_document,
            )

    min_ranks = {}
    for doc_id, tokens in tokenized_docs:
        for _, window, rank in iter_windows(doc_id, tokens):
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    for doc_id, tokens in tokenized_docs:
        removed_mask = [False] * len(tokens)
        for start, window, rank in iter_windows(doc_id, tokens):
            if min_ranks[window] < rank:
                removed_mask[start : start + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), remaining


def remove_duplicate_byte_spans(rows, width):
    return Counter(
        (*row, bytes(remaining))
        for *row, remaining in _remove_duplicate_spans(rows, bytes, width, True)
    )


def remove_duplicate_word_spans(rows, width):
    results = _remove_duplicate_spans(
        rows, lambda text: tuple(text.split()), width, False
    )
    return Counter((*row, b" ".join(remaining).decode()) for *row, remaining in results)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ) - {()}


def jaccard_links(rows, width, threshold_percent):
    """Return the minimum doc IDs, intersection size and union size for each pair of similar shingle sets."""
    ids_by_shingles = {}
    for doc_id, text in rows:
        ids_by_shingles.setdefault(shingle_set(text, width), set()).add(doc_id)
    min_ids = {
        shingles: min(ids - {None}, default=None)
        for shingles, ids in ids_by_shingles.items()
    }
    return Counter(
        (frozenset((min_ids[a], min_ids[b])), len(a & b), len(a | b))
        for a, b in combinations(min_ids, 2)
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    )


def jaccard_groups(rows, width, threshold_percent):
    """Compute the ``GROUP_COLUMNS`` values for each row using all-pairs Jaccard similarity."""
    sets = [shingle_set(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(
            sets[a] | sets[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    results = Counter()
    for (doc_id, _), shingles, label in zip(rows, sets, labels):
        ids = [row[0] for row, other_label in zip(rows, labels) if other_label == label]
        results[
            doc_id, len(shingles), min(set(ids) - {None}, default=None), len(ids)
        ] += 1
    return results
