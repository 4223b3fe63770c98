"""Plain Python reference implementations over a dict of texts keyed by id. They share no code with the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache

import regex
from tokenizers import Tokenizer

from gridform.llm.jobs import TOKENIZER
from gridform.llm.tokens import resolve_tokenizer_path

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(tokens, size):
    return [
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]


@cache
def _tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))


def token_ids(text, end_id):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def find_duplicate_groups(texts):
    """Map each document id to the retained id and size of its duplicate group."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[ascii_lower(text)].append(doc_id)
    return {
        doc_id: (max(group), len(group))
        for group in groups.values()
        for doc_id in group
    }


def roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def shingle_sets(texts, size):
    return {doc_id: set(shingles(words(text), size)) for doc_id, text in texts.items()}


def jaccard_links(sets, threshold_percent):
    """Compare all pairs of sets and return the id pairs whose Jaccard similarity meets the threshold."""
    return [
        (left_id, right_id)
        for left_id, left_set in sets.items()
        for right_id, right_set in sets.items()
        if left_id < right_id and (overlap := len(left_set & right_set))
        if 100 * overlap
        >= threshold_percent * (len(left_set) + len(right_set) - overlap)
    ]


def jaccard_components(texts, size, percent):
    """Map each document id to its distinct shingle count and connected component."""
    sets = shingle_sets(texts, size)
    return {
        doc_id: (len(sets[doc_id]), root)
        for doc_id, root in roots(sets, jaccard_links(sets, percent)).items()
    }


def deduplicate_lines(texts):
    """Map each document id to its deduplicated text and the indices of the removed lines."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), set()
        non_blank = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            indices, content = zip(*window, strict=True)
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        result[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ), sorted(removed)
    return result


def benchmark_matches(texts, items, threshold=0.8):
    """Return the best weighted Jaccard similarity over item-sized windows for each matching document-item pair."""

    def to_shingles(text):
        return tuple(
            shingles(regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()), 5)
        )

    item_freq = Counter(
        shingle
        for item in set(map(to_shingles, items.values()))
        for shingle in set(item)
    )

    def weight(bag):
        return sum(
            count * max(1, 4 - int(math.log2(item_freq[shingle] or 1)))
            for shingle, count in bag.items()
        )

    matches = {}
    for doc_id, text in texts.items():
        doc_shingles = to_shingles(text)
        for item_id, item in items.items():
            item_bag = Counter(to_shingles(item))
            if item_bag.keys() & set(doc_shingles):
                windows = (
                    Counter(doc_shingles[i : i + item_bag.total()])
                    for i in range(len(doc_shingles))
                )
                max_similarity = max(
                    weight(window & item_bag) / weight(window | item_bag)
                    for window in windows
                )
                if max_similarity >= threshold:
                    matches[doc_id, item_id] = max_similarity
    return matches


def unigram_scores(training_texts, texts):
    """Map each document id to its token count, in-vocabulary token count and add-one smoothed log10 probability."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    smoothed_total = counts.total() + len(counts) + 1
    freqs_by_doc = {
        doc_id: [counts[token] for token in [*words(text), None]]
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in freqs_by_doc.items()
    }
