"""Brute-force Python reference implementations of the text operators. Too slow for use outside tests."""

import math
from collections import Counter


class Bm25:
    """BM25 over a mapping from ids to lists of terms."""

    def __init__(self, documents):
        self.counts = {
            doc_id: Counter(terms) for doc_id, terms in documents.items() if terms
        }
        self.df = Counter(term for counts in self.counts.values() for term in counts)
        self.mean_length = sum(counts.total() for counts in self.counts.values()) / len(
            self.counts
        )

    def idf(self, term):
        return math.log(
            1 + (len(self.counts) - self.df[term] + 0.5) / (self.df[term] + 0.5)
        )

    def scores(self, terms, min_matches=1):
        """Score every document that contains at least ``min_matches`` distinct query terms."""
        doc_scores = {}
        for doc_id, counts in self.counts.items():
            matched_terms = counts.keys() & set(terms)
            if len(matched_terms) >= min_matches:
                length_norm = 1.2 * (0.25 + 0.75 * counts.total() / self.mean_length)
                doc_scores[doc_id] = sum(
                    self.idf(term) * 2.2 * counts[term] / (counts[term] + length_norm)
                    for term in matched_terms
                )
        return doc_scores

    def similar(self, doc_id):
        """Score the other documents that match enough of this document's top TF-IDF keywords."""
        counts = self.counts[doc_id]
        eligible_terms = [term for term in counts if self.df[term] >= 5]
        keywords = sorted(
            eligible_terms, key=lambda term: (-counts[term] * self.idf(term), term)
        )[:12]
        doc_scores = self.scores(keywords, max(1, len(keywords) * 3 // 10))
        doc_scores.pop(doc_id, None)
        return doc_scores


def best(scores, k=10):
    return sorted(scores, key=lambda doc_id: (-round(scores[doc_id], 6), doc_id))[:k]


def edit_distance(source, target):
    distances = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        prev_row, distances = distances, [i]
        for j, target_char in enumerate(target, 1):
            distances.append(
                min(
                    prev_row[j] + 1,
                    distances[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return distances[-1]
