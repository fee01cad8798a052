"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

_ASCII_LOWER = {code: code + 32 for code in range(65, 91)}


def connected_components(ids, edges):
    """Return each node's component id (the lowest id in its component) and degree, by index."""
    components = [{i} for i in range(len(ids))]
    degrees = Counter(node for edge in edges for node in edge)
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for i in merged:
                components[i] = merged
    component_ids = [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return component_ids, [degrees[i] for i in range(len(ids))]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def is_similar(one, other, percent):
    if not one or 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
        return False
    overlap = len(one & other)
    return 100 * overlap >= percent * (len(one) + len(other) - overlap)


def jaccard_join(docs, width, percent):
    """Return (id, shingle count, component id, degree) for each document."""
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [shingles(text, width) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingle_sets[a], shingle_sets[b], percent)
    ]
    return list(zip(ids, map(len, shingle_sets), *connected_components(ids, edges)))


def cosine_similarity_join(rows, cosine):
    """Return (id, component id, degree) for each vector."""
    indices_by_dim, edges = defaultdict(list), []
    for i, (_, vector) in enumerate(rows):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            indices_by_dim[len(vector)].append(i)
    for indices in indices_by_dim.values():
        vectors = np.array([rows[i][1] for i in indices])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= cosine, 1))
        edges += [(indices[a], indices[b]) for a, b in similar_pairs]
    ids = [vec_id for vec_id, _ in rows]
    return list(zip(ids, *connected_components(ids, edges)))


def remove_repeated_spans(texts, length):
    """Return the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(text, mask) if not masked))
        )
    return results


def deduplicate_lines(docs, percent):
    """Return the line-deduplicated text by document id. Ids must be unique."""
    seen, results = [], {}
    for doc_id, text in sorted(docs):
        unique_lines = []
        for line in text.split("\n"):
            words = set(line.lower().encode().split())
            if not any(is_similar(words, other, percent) for other in seen):
                unique_lines.append(line)
            seen.append(words)
        results[doc_id] = "\n".join(unique_lines)
    return results


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char))
            )
    return row[-1]


def common_subsequence(one, other):
    row = [0] * (len(other) + 1)
    for word in one:
        prev_row, row = row, [0]
        for j, other_word in enumerate(other):
            row.append(
                prev_row[j] + 1 if word == other_word else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def min_bin_count(lengths, capacity):
    packings = {()}
    for length in sorted(lengths, reverse=True):
        packings = {
            tuple(sorted([*bins[:i], load + length, *bins[i + 1 :]]))
            for bins in packings
            for i, load in enumerate([*bins, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def phrase_counts(rows, max_words):
    """Count n-grams in (language, text) rows, keyed by language and word tuple."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").translate(_ASCII_LOWER)
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang, words[i : i + size]] += 1
    return counts


def collocations(rows, max_words, min_count, top, covered_percent=100):
    """Return (language, rank, phrase, count, left count, right count, total words, score) rows."""
    counts = phrase_counts(rows, max_words)
    word_totals = Counter()
    covered = set()
    scored = []
    frequent = {key: count for key, count in counts.items() if count >= min_count}
    for (lang, words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    for (lang, words), count in frequent.items():
        subphrases = {words[a:b] for a, b in combinations(range(len(words) + 1), 2)} - {
            words
        }
        covered |= {
            (lang, w)
            for w in subphrases
            if 100 * count >= covered_percent * counts[lang, w]
        }
    for (lang, words), count in frequent.items():
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [
            1000 * count * word_totals[lang] // (left * right)
            for left, right in split_counts
        ]
        if scores and (lang, words) not in covered:
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    *weakest_split,
                    word_totals[lang],
                    min(scores),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return [row for row in ranked if row[1] <= top]


def prefix_trie(conversations):
    """Return one row per trie node.

    Each row holds the representative conversation id, depth, parent's representative id, member
    count, child count, leaf count, prefix-sharing savings, and ids of conversations ending there.
    """
    members = defaultdict(list)
    child_counts = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts.update(node[:-1] for node in members if node)
    leaf_counts, savings = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            savings[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
        )
        + (
            leaf_counts[node],
            savings[node],
            tuple(i for i in ids if len(conversations[i]) == len(node)),
        )
        for node, ids in members.items()
    ]


def generalised_jaccard(one, other):
    """Return the weighted Jaccard similarity of two ``Counter`` objects."""
    return sum((one & other).values()) / sum((one | other).values())


def simple_tree_matching(one, other):
    """Return the size of the largest node matching that preserves labels, parents and order.

    Each tree is a (label, children) pair.
    """
    if one[0] != other[0]:
        return 0
    row = [0] * (len(other[1]) + 1)
    for child in one[1]:
        prev_row, row = row, [0]
        for j, other_child in enumerate(other[1]):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + simple_tree_matching(child, other_child),
                )
            )
    return row[-1] + 1
