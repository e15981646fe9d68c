"""Brute-force reference implementations of the operators, over lists of (id, text)."""

import math
import re
from collections import Counter
from itertools import combinations, groupby, pairwise

from tests.llm.corpora import sha256, split_words


def flag_repeated_units(
    docs, split_units, window: int, within_documents: bool
) -> list[list[bool]]:
    """Flag the units of each document that are covered by a window with an earlier occurrence."""
    first_seen = {}
    sequences = [(doc_id, split_units(text)) for doc_id, text in docs]

    def iter_windows(doc_id, units):
        for start in range(len(units) - window + 1 if doc_id is not None else 0):
            yield start, units[start : start + window], (
                doc_id,
                start * within_documents,
            )

    for sequence in sequences:
        for _, ngram, position in iter_windows(*sequence):
            first_seen[ngram] = min(position, first_seen.get(ngram, position))
    flags = [[False] * len(units) for _, units in sequences]
    for sequence, doc_flags in zip(sequences, flags):
        for start, ngram, position in iter_windows(*sequence):
            if first_seen[ngram] < position:
                doc_flags[start : start + window] = [True] * window
    return flags


def without_copied_words(docs, window: int = 13) -> list[tuple]:
    flags = flag_repeated_units(
        docs, lambda text: tuple(split_words(text)), window, False
    )
    rows = []
    for (doc_id, text), doc_flags in zip(docs, flags):
        deduped = " ".join(
            word
            for word, is_repeat in zip(split_words(text), doc_flags)
            if not is_repeat
        )
        rows.append((doc_id, len(doc_flags), sum(doc_flags), deduped))
    return rows


def without_repeated_bytes(docs, length: int = 100) -> list[tuple]:
    def to_utf8(text):
        return (text or "").encode()

    rows = []
    for (doc_id, text), doc_flags in zip(
        docs, flag_repeated_units(docs, to_utf8, length, True)
    ):
        deduped = bytes(
            byte for byte, is_repeat in zip(to_utf8(text), doc_flags) if not is_repeat
        )
        rows.append(
            (
                doc_id,
                len(doc_flags),
                sum(doc_flags),
                sum(is_repeat for is_repeat, _ in groupby(doc_flags)),
                deduped,
            )
        )
    return rows


def cluster_by_jaccard(docs, width: int = 5, threshold_pct: int = 80) -> list[tuple]:
    def build_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {
            words[i : i + width] for i in range(max(len(words) - width, 0) + 1) if words
        }

    ids = [doc_id for doc_id, _ in docs]
    shingles = [build_shingles(text) for _, text in docs]
    clusters = [{row} for row in range(len(docs))]
    degrees = Counter()
    for a, b in combinations(
        [row for row, doc_id in enumerate(ids) if doc_id is not None], 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            for row in merged:
                clusters[row] = merged
    return [
        (
            ids[row],
            len(shingles[row]),
            min(ids[member] for member in members),
            degrees[row],
        )
        for row, members in enumerate(clusters)
    ]


def compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
    )


def passes_quality_rules(text: str | None) -> bool:
    words = split_words(text)
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words = (
        compute_quality_metrics(text)
    )
    ratio_limits = [
        (n_repeated_words, n_words, 30),
        (
            n_duplicate_lines,
            sum(bool(split_words(line)) for line in (text or "").split("\n")),
            50,
        ),
        (sum(a == b for a, b in pairwise(words)), n_words, 30),
        (n_symbols, n_words, 10),
        (sum(map(str.isupper, words)), n_words, 50),
        (sum(not any(map(str.isalpha, word)) for word in words), n_words, 30),
    ]
    within_limits = all(
        100 * count <= max_pct * total for count, total, max_pct in ratio_limits
    )
    return within_limits and n_words >= 20 and 2 * n_words <= n_chars <= 15 * n_words


def compute_mix_targets(sizes: dict, max_copies: int = 3) -> dict:
    """Allocate source targets by cyclic weights 1, 2, 3, redistributing any excess over a cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    capped = {}
    while True:
        budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            s: budget * weights[s] / sum(weights[o] for o in uncapped) for s in uncapped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in uncapped
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def rank_documents_bm25(
    queries, docs, k: int = 50, k1_tenths: int = 20, b: int = 50
) -> list[tuple]:
    def count_terms(text):
        return Counter(
            re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        )

    corpus = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if doc_id is not None and (term_freqs := count_terms(text))
    ]
    n_docs = len(corpus)
    n_terms = sum(term_freqs.total() for _, term_freqs in corpus)
    doc_freqs = Counter(term for _, term_freqs in corpus for term in term_freqs)
    rows = []

    def score(query_terms, term_freqs):
        length_norm = k1_tenths * (100 - b + b * term_freqs.total() * n_docs // n_terms)
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for query_id in {query_id for query_id, _ in queries} - {None}:
        query_terms = {
            term
            for qid, text in queries
            if qid == query_id
            for term in count_terms(text)
        }
        hits = sorted(
            (-score(query_terms, term_freqs), doc_id) for doc_id, term_freqs in corpus
        )[:k]
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits, 1)
            if neg_score
        ]
    return rows


def runs_of(words, min_words: int = 12) -> list[tuple]:
    """Return (start, length, smallest period) for each periodic run, by checking every lag."""
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[lag:])):
            group_size = len(list(group))
            if is_match and group_size + lag >= max(min_words, 2 * lag):
                periods.setdefault((start, group_size + lag), lag)
            start += group_size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapse_periodic_runs(words, runs) -> list:
    removed = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed]


def summarize_periodic_runs(doc_id, text) -> tuple:
    runs = runs_of(words := split_words(text))
    longest = min(runs, key=lambda run: (-run[1], run), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(collapse_periodic_runs(words, runs))
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(serialized_runs),
        sha256(collapsed_text),
    )
